"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue, including the document, divided by the source's target size. Sorting by
finish time interleaves the queues so that every prefix of the stream has the target proportions
(Demers, Keshav and Shenker, 1989). The stream is truncated at the budget. Only metadata is sorted,
never the text itself.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.documents import (
    WORD,
    as_documents,
    digest,
    restore_columns,
    replicate_rows,
)
from plinth.llm.steps import ScratchSpace, save
from plinth.operators.groups import ScanPass, position, scan_large_groups, sum_before

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """Sampling counts and training order for a data mix.

    ``shares`` has one row per input row: ``doc_id``, ``size``, its source's ``source_size`` and
    ``target``, ``taken`` (words sampled), ``source`` and ``copies``. ``stream`` has one row per copy:
    ``position`` in the training order, ``start`` (word offset), ``doc_id``, ``source``, ``epoch`` and ``size``.
    """

    shares: DataFrame
    stream: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Compute how many times each document is sampled and in what order. Sizes are word counts.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code-point order. The total budget is ``budget_share`` times the
    corpus size. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    Null is treated as a separate source and sorts last. Null, empty and blank texts have size 0 and
    are never sampled. Documents are never split, so a source can miss its target by about the size of
    its longest document. Rows with null or duplicate ids count as separate documents. Ties in finish
    time are broken by source order. Other columns are ignored, empty input produces an empty mix,
    and the result is deterministic.
    """
    plan = _build_plan(
        _with_document_key(docs, id_col, text_col, source_col),
        weights,
        budget_share,
        max_epochs,
        seed,
    )
    return plan._replace(shares=plan.shares.drop("key"))


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` samples it, in no particular order.

    If rows have the same id, source and text, one of them supplies the other columns for all their copies.
    """
    keyed_df = _with_document_key(docs, id_col, text_col, source_col)
    return restore_columns(
        replicate_rows(
            keyed_df,
            _build_plan(keyed_df, weights, budget_share, max_epochs, seed).shares,
        ),
        docs,
    )


def _with_document_key(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    normalized_df = as_documents(docs, id_col, text_col, source=source_col).withColumn(
        "source", F.col("source").cast("string")
    )
    return normalized_df.withColumn(
        "key", F.struct("doc_id", "source", digest("text").alias("digest"))
    )


def _build_plan(
    keyed_df: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> MixPlan:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    sizes_df = keyed_df.select(
        "key",
        F.struct("source").alias("queue"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    with ScratchSpace() as scratch:
        sizes = scratch.save(sizes_df, size=F.sum("size"))
        budget = budget_share * sizes.totals["size"]
        sources = sizes.rows.groupBy("queue").agg(F.sum("size").alias("source_size"))
        source_scan = ScanPass(
            [F.isnull("queue.source"), "queue.source"], {"source_no": position()}
        )
        sources = scratch.save(
            scan_large_groups(sources, [], source_scan).withColumn(
                "weight", _source_weight(weights)
            )
        ).rows
        targets = scratch.save(_with_targets(sources, budget, max_epochs))
        documents = sizes.rows.join(targets.for_join(), "queue")

        queued_df = scratch.save(_with_finish_times(documents, max_epochs, seed)).rows
        finish_time_scan = ScanPass(
            ["finish", "source_no", "served"],
            {"position": position(), "start": sum_before(F.col("size"))},
        )
        stream = scan_large_groups(queued_df, [], finish_time_scan).filter(
            F.col("start") + F.col("size") <= budget
        )
        stream = save(
            stream.select(
                "position", "start", "doc_id", "source", "epoch", "size", "row"
            )
        ).rows

        copy_counts = documents.join(
            stream.groupBy("row").agg(F.count("*").alias("copies")), "row", "left"
        )
        shares = copy_counts.fillna({"copies": 0}).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "key.source",
            "copies",
            "key",
        )
        return MixPlan(save(shares).rows, stream.drop("row"))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    weight_by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*weight_by_source]).cast("array<string>"),
        F.lit([*weight_by_source.values()]).cast("array<double>"),
    )
    mapped_weight = F.coalesce(F.try_element_at(weight_map, "queue.source"), F.lit(0.0))
    return F.when(F.isnull("queue.source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until the budget is met or all sources are capped."""
    capacity = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_finish_times(documents: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    copies = documents.filter("size > 0 AND target > 0").withColumn(
        "epoch", F.explode(F.lit([*range(max_epochs)]))
    )
    random_key = F.xxhash64(F.lit(seed), "epoch", "key").alias("draw")
    copies = copies.select(
        "row",
        "key.doc_id",
        "key.source",
        "source_no",
        "target",
        "size",
        "epoch",
        random_key,
    )
    queue_scan = ScanPass(
        ["epoch", "draw", "row"], {"served": sum_before(F.col("size"))}
    )
    queued_df = scan_large_groups(copies, ["source_no"], queue_scan)
    return queued_df.withColumn("finish", F.expr("(served + size) / target")).drop(
        "draw", "target"
    )
