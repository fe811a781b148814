"""Known-value and property-based tests for the batch kernels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plinth.kernels import crs, hilbert, mvt, predicates, wkb
from tests import plain, plain_files

points = st.tuples(st.integers(0, 8), st.integers(0, 8))
rings = st.lists(points, min_size=3, max_size=7).map(
    lambda vertices: [*vertices, vertices[0]]
)
shapes = st.lists(st.lists(rings, min_size=1, max_size=2), min_size=1, max_size=2)
hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


def batch(*geometries):
    return wkb.from_wkb(pa.array([plain.wkb(*shape) for shape in geometries]))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            shapes, st.sampled_from("<>"), st.integers(0, 400), st.binary(max_size=2)
        ),
        max_size=6,
    )
)
def test_wkb_parsing_matches_reference_on_valid_and_corrupt_input(cases):
    values = []
    for shape, byte_order, offset, noise in cases:
        valid_wkb = plain.wkb(*shape, order=byte_order)
        values += [
            valid_wkb,
            valid_wkb[:offset],
            (valid_wkb[:offset] + noise + valid_wkb[offset + len(noise) :])[
                : len(valid_wkb)
            ],
            None,
        ]
    round_tripped = wkb.to_wkb(
        wkb.from_wkb(pa.array([b"skipped", *values], pa.binary())[1:])
    ).to_pylist()
    for value, actual in zip(values, round_tripped, strict=True):
        shape = plain.parse(value)
        assert actual == (shape and plain.wkb(*shape, multi=plain.is_multi(value)))


@hypothesis_settings
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_decimal_text_uses_shortest_positional_notation(number):
    assert wkb.decimal_text(pa.array([number])).to_pylist() == [
        np.format_float_positional(number, trim="-")
    ]


@hypothesis_settings
@given(st.lists(st.tuples(shapes, shapes, points, points), min_size=1, max_size=5))
def test_predicates_match_reference_on_arbitrary_geometries(cases):
    left_shapes, right_shapes, corners, opposite_corners = zip(*cases)
    bboxes = [plain.box([[pair]]) for pair in zip(corners, opposite_corners)]
    left_batch = batch(*left_shapes)
    right_batch = batch(*right_shapes)
    assert predicates.intersects(left_batch, right_batch).tolist() == list(
        map(plain.meets, left_shapes, right_shapes)
    )
    assert predicates.self_crossing(left_batch).tolist() == list(
        map(plain.self_crossing, left_shapes)
    )
    assert predicates.intersects_bbox(left_batch, *np.array(bboxes).T).tolist() == [
        plain.meets(s, [[plain.rectangle(*b)]]) for s, b in zip(left_shapes, bboxes)
    ]
    assert predicates.distance_to_point(
        left_batch, *np.array(corners).T
    ) == pytest.approx(list(map(plain.distance, left_shapes, corners)))


def test_known_points_reproject_within_one_millimetre():
    coords_by_epsg = {
        4326: (5, 50),
        3035: (3962799.451, 2999718.853),
        3857: (556597.454, 6446275.841),
    }
    coords_by_epsg |= {
        32631: (643329.124, 5540547.370),
        25831: (643329.124, 5540547.370),
        3034: (3654072.122, 2596848.660),
    }
    for source_epsg, (x, y) in coords_by_epsg.items():
        for target_epsg, expected in coords_by_epsg.items():
            actual = np.ravel(
                crs.transform_points([x], [y], np.array([source_epsg]), target_epsg)
            )
            assert actual == pytest.approx(
                expected, abs=1e-8 if target_epsg == 4326 else 1e-3
            )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 26), st.integers(0, 2**26), st.integers(0, 2**26)),
        max_size=5,
    )
)
def test_tile_ids(tiles):
    tiles = [(12, 3423, 1763), *((z, x % 2**z, y % 2**z) for z, x, y in tiles)]
    ids = hilbert.zxy_to_tile_ids(*np.array(tiles).T)
    assert ids.tolist() == [19078479, *(plain.tile_id(*tile) for tile in tiles[1:])]
    assert list(zip(*hilbert.tile_ids_to_zxy(ids))) == tiles


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            shapes,
            st.none() | st.text(),
            st.integers(-(2**63), 2**63 - 1),
            st.booleans(),
        ),
        min_size=1,
        max_size=4,
    )
)
def test_vector_tiles_round_trip_and_merge(features):
    geometries, *columns = zip(*features)
    geometry_batch = batch(*geometries)
    commands = mvt.encode_commands(
        geometry_batch.moved(
            geometry_batch.x.astype(np.int64), geometry_batch.y.astype(np.int64)
        )
    )
    attributes = dict(
        zip("snb", map(pa.array, columns, (pa.string(), pa.int64(), pa.bool_())))
    )
    tiles = mvt.encode_tiles(
        pa.array(["a", "a"]), np.array([1, len(geometries) - 1]), commands, attributes
    ).to_pylist()
    expected = [
        ({k: v for k, v in zip("snb", values) if v is not None}, plain.rings(shape))
        for shape, *values in features
    ]
    (merged,) = mvt.ParsedTiles(tiles).merged(np.array([2])).to_pylist()
    assert plain_files.read_tile(merged) == {"a": expected}
    for name, column in zip("snb", columns):
        values, indices = mvt.ParsedTiles([merged]).property(name)
        assert [
            None if index is None else values[index] for index in indices.to_pylist()
        ] == list(column)
    first_part, n_values = mvt.encode_layer_part(
        commands[:1], {name: array[:1] for name, array in attributes.items()}, 0
    )
    parts = (
        first_part
        + mvt.encode_layer_part(
            commands[1:],
            {name: array[1:] for name, array in attributes.items()},
            n_values,
        )[0]
    )
    assert plain_files.read_tile(
        mvt.encode_layer_header("a", "snb", len(parts)) + parts
    ) == {"a": expected}
    assert (mvt.decode_commands(commands).x == geometry_batch.x).all() and list(
        mvt.count_features(merged)
    ) == [("a", len(geometries))]


@pytest.mark.parametrize("epsg", crs.GRID_PROJECTIONS)
def test_projection_round_trips_and_maps_central_meridian_to_false_easting(epsg):
    projection = crs.GRID_PROJECTIONS[epsg]
    lon = projection.origin_lon + np.array([0, -2.9, 2.9])
    lat = np.array([46.5, 30, 71]) * (-1 if epsg > 32700 else 1)
    x, y = projection.from_lonlat(lon, lat)
    assert np.allclose(projection.to_lonlat(x, y), (lon, lat), rtol=0, atol=2e-8)
    assert (
        x[0] == pytest.approx({3034: 4e6, 2154: 7e5}.get(epsg, 5e5)) and (y > 0).all()
    )
