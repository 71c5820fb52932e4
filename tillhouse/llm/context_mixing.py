"""Score texts by how well a context mixing model of the corpus compresses them.

Training aggregates the corpus into byte window counts. From these, Spark computes exact next-byte
counts per context and then trains the mixer online: each bounded shard of windows is processed in
a seeded order, and the shards' parameters are averaged.

The number of contexts grows with the corpus. If they all fit the broadcast limit, scoring needs no
shuffle. Otherwise the most frequent are broadcast and the rest stay in a table, which each shard of
windows or chunk of texts joins to fetch the counts it needs. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    list_array,
    run_offsets,
    iter_bounded_slices,
    unpack_lists,
)
from tillhouse.llm.bit_counts import BitCounts
from tillhouse.llm.bit_mixer import (
    MixingModel,
    code_lengths,
    initial_parameters,
    learn_online,
    text_windows,
    window_grams,
)
from tillhouse.llm.frames import (
    broadcast_if_small,
    columns_except,
    broadcast_model,
    sum_counts,
    with_struct_fields,
)
from tillhouse.llm.text import (
    CHUNK_BYTES,
    struct_array,
    iter_text_chunks,
    make_text_udf,
    to_valid_utf8,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, materialize_counted

_CHUNK_BYTES = 4 << 20
_SHARD_WINDOWS = 1 << 17
_SCORE_SCHEMA = "score double, bits_per_byte double"


@dataclass(frozen=True)
class CorpusModel(MixingModel):
    """A mixing model trained on a corpus.

    `rare` holds the `followers` of each `context` missing from `counts`, or is None if `counts` is
    complete.
    """

    rare: DataFrame | None


def train_mixing_model(docs: DataFrame, table_bits: int = 22) -> CorpusModel:
    """Train a model on every byte of the `text` column, with ASCII letters lowercased.

    At most 2**table_bits grams (context and next-byte pairs) are broadcast, at 16 bytes each. This
    limit determines where counts are stored and does not affect scores. Null texts are treated as
    empty, and duplicate rows are all counted. With no input rows, every bit has probability 0.5.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, texts in iter_text_chunks(batches):
            yield np.unique(text_windows(texts)[0].view(np.int64), return_counts=True)

    windows = materialize(sum_counts(docs.select(to_valid_utf8()), count_windows))
    counts, rare_contexts = _count_contexts(windows, 1 << table_bits)
    return CorpusModel(
        counts, _learn_parameters(windows, counts, rare_contexts), rare_contexts
    )


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Add `score`, the log10 probability of `text` with its end marker, and `bits_per_byte`.

    The end marker counts as a byte, so a null or empty text costs only that marker. Each text is
    scored independently. All rows are preserved, and existing columns of these names are replaced.
    """
    counts_bc = broadcast_model(docs.sparkSession, model.counts)
    parameters = model.parameters

    def compute_scores(texts: pa.Array, counts: BitCounts) -> pa.Array:
        bits, symbol_counts = code_lengths(MixingModel(counts, parameters), texts)
        return struct_array(
            score=-bits * np.log10(2), bits_per_byte=bits / symbol_counts
        )

    if model.rare is None:
        scores = make_text_udf(
            lambda texts: compute_scores(texts, counts_bc.value),
            _SCORE_SCHEMA,
            _CHUNK_BYTES,
        )
        return with_struct_fields(docs, scores("text"), ["score", "bits_per_byte"])

    def get_windows(chunk: pa.Table) -> np.ndarray:
        return text_windows(chunk["text"].combine_chunks())[0]

    def score_chunk(chunk: pa.Table, counts: BitCounts) -> pa.Table:
        scores = pa.Table.from_struct_array(
            compute_scores(chunk["text"].combine_chunks(), counts)
        )
        return scores.append_column("row_no", chunk["row_no"])

    rows = _materialise_chunks(docs)
    texts = rows.select("part", "row_no", to_valid_utf8(coalesce("row.text", lit(""))))
    scores = _apply_per_chunk(
        texts,
        counts_bc,
        model.rare,
        get_windows,
        score_chunk,
        f"{_SCORE_SCHEMA}, row_no long",
    )
    scored_row = col("row")
    for name in ("score", "bits_per_byte"):
        scored_row = scored_row.withField(name, col(name))
    return (
        rows.join(broadcast_if_small(scores), "row_no")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _count_contexts(
    windows: DataFrame, max_grams: int
) -> tuple[BitCounts, DataFrame | None]:
    """Return the most frequent contexts, up to `max_grams` grams, and a table of any others."""

    def extract_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for grams in window_grams(batch["key"].to_numpy().view(np.uint64)):
                yield grams, batch["n"]

    def collect_counts(grams: DataFrame, complete: bool) -> BitCounts:
        table = grams.toArrow()
        return BitCounts.of(table["key"].to_numpy(), table["n"].to_numpy(), complete)

    grams, num_grams = materialize_counted(sum_counts(windows, extract_grams))
    if num_grams <= max_grams:
        return collect_counts(grams, complete=True), None

    contexts = materialize(
        grams.groupBy(shiftright("key", 8).alias("context")).agg(
            collect_list(struct("key", "n")).alias("followers"),
            floor(log2(F.sum("n"))).alias("level"),
        )
    )
    levels = (
        contexts.groupBy("level")
        .agg(F.sum(size("followers")).alias("grams"))
        .toArrow()
        .sort_by([("level", "descending")])
    )
    frequent_levels = levels["level"].filter(
        np.cumsum(levels["grams"].to_numpy()) <= max_grams
    )
    is_frequent = col("level").isin(frequent_levels.to_pylist())
    counts = collect_counts(
        contexts.filter(is_frequent).select(inline("followers")), complete=False
    )
    return counts, contexts.filter(~is_frequent).drop("level")


def _learn_parameters(
    windows: DataFrame, counts: BitCounts, rare_contexts: DataFrame | None
) -> np.ndarray:
    counts_bc = broadcast_model(windows.sparkSession, counts)

    def get_windows(shard: pa.Table) -> np.ndarray:
        return shard["key"].to_numpy().view(np.uint64)

    def train_shard(shard: pa.Table, counts: BitCounts) -> pa.Table:
        shard = shard.sort_by("draw")
        values, usage = learn_online(counts, get_windows(shard), shard["n"].to_numpy())
        indices = np.flatnonzero(usage)
        return pa.table(
            {"place": indices, "value": values[indices], "usage": usage[indices]}
        )

    num_shards = windows.count() // _SHARD_WINDOWS + 1
    key_hash = xxhash64("key")
    sharded = windows.withColumns(
        {"draw": key_hash, "part": pmod(key_hash, lit(num_shards))}
    )
    averages = (
        _apply_per_chunk(
            sharded,
            counts_bc,
            rare_contexts,
            get_windows,
            train_shard,
            "place long, value float, usage double",
        )
        .groupBy("place")
        .agg(expr("sum(value * usage) / sum(usage) AS value"))
        .toArrow()
    )
    counts_bc.destroy()
    parameters = initial_parameters()
    parameters[averages["place"].to_numpy()] = averages["value"].to_numpy()
    return parameters


def _materialise_chunks(docs: DataFrame) -> DataFrame:
    """Materialise each document as a `row` struct with a unique `row_no` and a chunk id, `part`."""

    def assign_chunk_ids(row_ids: pa.Array, sizes: pa.Array) -> pa.Array:
        chunk_ids = row_ids.to_numpy().copy()
        for chunk in iter_bounded_slices(sizes.to_numpy(), CHUNK_BYTES):
            chunk_ids[chunk] = chunk_ids[chunk.start]
        return pa.array(chunk_ids)

    rows = docs.select(
        struct(*columns_except(docs)).alias("row"),
        monotonically_increasing_id().alias("row_no"),
        (zeroifnull(octet_length(to_valid_utf8())) + 1).alias("size"),
    )
    chunk_id = arrow_udf(assign_chunk_ids, "long")("row_no", "size")
    return materialize(rows.select("row", "row_no", chunk_id.alias("part")))


def _apply_per_chunk(
    df: DataFrame,
    counts_bc: Broadcast,
    rare_contexts: DataFrame | None,
    get_windows: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, BitCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each chunk, grouped by `part`, with counts that cover all of its windows.

    A chunk looks up each gram whose context is not broadcast once and receives sixteen counts, so
    memory use scales with the chunk size rather than the model size. A context that is also missing
    from `rare_contexts` is treated as unseen.
    """
    chunks = df.groupBy("part")
    if rare_contexts is None:
        return chunks.applyInArrow(lambda chunk: func(chunk, counts_bc.value), schema)

    def find_missing_grams(chunk: pa.Table) -> pa.Table:
        grams = window_grams(
            np.sort(pa.array(get_windows(chunk)).unique().to_numpy())
        ).ravel()
        grams = grams[run_offsets(grams)[:-1]]
        grams = grams[counts_bc.value.lacks(grams)]
        return pa.table(
            {"part": np.full(len(grams), chunk["part"][0].as_py()), "gram": grams}
        )

    def compute_bit_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A context may appear in several rows, so use the row index as a surrogate key.
            keys, n = (
                field.to_numpy() for field in batch["followers"].flatten().flatten()
            )
            contexts = np.arange(len(batch)) << 8
            followers = (
                contexts.repeat(batch["followers"].value_lengths().to_numpy())
                | keys & 255
            )
            counts = BitCounts.of(followers, n).look_up(
                contexts | batch["gram"].to_numpy() & 255
            )
            lists = list_array(16 * np.arange(len(batch) + 1), counts.ravel())
            yield pa.record_batch(
                {"part": batch["part"], "gram": batch["gram"], "counts": lists}
            )

    def apply_with_fetched(chunk: pa.Table, fetched: pa.Table) -> pa.Table:
        counts = unpack_lists(fetched["counts"])[0].reshape(-1, 8, 2)
        return func(
            chunk, counts_bc.value.with_fetched(fetched["gram"].to_numpy(), counts)
        )

    missing = chunks.applyInArrow(find_missing_grams, "part long, gram long")
    matched = lookup_join(
        missing.withColumn("context", shiftright("gram", 8)), rare_contexts, "context"
    )
    fetched = matched.drop("context").mapInArrow(
        compute_bit_counts, "part long, gram long, counts array<float>"
    )
    return chunks.cogroup(fetched.groupBy("part")).applyInArrow(
        apply_with_fetched, schema
    )
