"""Map styling expressions for building colours, extrusion heights and popups."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from plinth.functions.values import decimal_text, finite_or_null, quoted

# The colour ramp, its stops for height and construction year, and the colours for building types.
COLOUR_RAMP = ("#648FFF", "#785EF0", "#DC267F", "#FE6100", "#FFB000")
HEIGHT_STOPS = (0, 10, 20, 30, 40)
YEAR_STOPS = (1945, 1965, 1985, 2005, 2025)
TYPE_COLOURS = {"residential": "#648FFF", "non-residential": "#FFB000"}
GREY = "#DDDDDD"
# Style names, attributes excluded from popups, and the placeholder text for empty popups.
STYLES = ("Height", "Construction year", "Type")
POPUP_EXCLUDED_ATTRIBUTES = ("id", "id_source")
EMPTY_POPUP_TEXT = "No information."


def interpolate_colour(value: str, stops: Sequence[float]) -> Column:
    """Linearly interpolate each RGB channel between the stops. Null and non-finite values are grey."""
    cases = [
        f"WHEN NOT coalesce(abs(double({value})) < double('inf'), false) THEN '{GREY}'"
    ]
    cases.append(f"WHEN {value} <= {stops[0]} THEN '{COLOUR_RAMP[0]}'")
    for (low, low_hex), (high, high_hex) in pairwise(zip(stops, COLOUR_RAMP)):
        channels = [
            f"{weight} * floor({a} + {b - a} * (double({value}) - {low}) / {high - low} + 0.5d)"
            for weight, a, b in zip(
                (1 << 16, 1 << 8, 1),
                bytes.fromhex(low_hex[1:]),
                bytes.fromhex(high_hex[1:]),
            )
        ]
        cases.append(
            f"WHEN {value} <= {high} THEN concat('#', lpad(hex({' + '.join(channels)}), 6, '0'))"
        )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{COLOUR_RAMP[-1]}' END")


def type_colour(value: str) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN '{colour}'" for name, colour in TYPE_COLOURS.items()
    )
    return F.expr(f"CASE {value} {cases} ELSE '{GREY}' END")


def colour(style: str = STYLES[0]) -> Column:
    """Return a building's colour for the given style, or grey if the style is unknown."""
    match style:
        case "Height":
            return interpolate_colour("height", HEIGHT_STOPS)
        case "Construction year":
            return interpolate_colour("age", YEAR_STOPS)
        case "Type":
            return type_colour("type")
    return F.lit(GREY)


def extrusion() -> Column:
    return F.coalesce(finite_or_null("height"), F.lit(0.0))


def with_style(buildings: DataFrame, style: str = STYLES[0]) -> DataFrame:
    """Add the ``colour`` and ``extrusion`` columns."""
    return buildings.withColumns({"colour": colour(style), "extrusion": extrusion()})


def build_popup(features: DataFrame, attributes: Sequence[str]) -> Column:
    """Build a map column from popup attribute names to their display text."""
    entries = []
    for name in attributes:
        if name not in POPUP_EXCLUDED_ATTRIBUTES:
            is_float = isinstance(
                features.schema[name].dataType, DoubleType | FloatType
            )
            text = (
                decimal_text(finite_or_null(quoted(name)))
                if is_float
                else F.col(quoted(name)).cast("string")
            )
            entries += [F.lit(name), text]
    popup_map = F.map_filter(F.create_map(*entries), lambda _, text: text.isNotNull())
    return F.when(F.size(popup_map) > 0, popup_map).otherwise(
        F.create_map(F.lit(""), F.lit(EMPTY_POPUP_TEXT))
    )
