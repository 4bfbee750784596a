"""Bin packing of tokenised documents into as few training sequences as possible.

Documents are split only if they exceed the sequence length. A single packing plan is computed for
the whole corpus from a histogram of piece lengths (see ``bin_plan``). Each piece is then assigned
a slot by its rank among pieces of the same length, so no task has to hold all pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import integer_divide
from dialtally.llm.bin_plan import BinRun, plan_bins
from dialtally.llm.frames import materialize_to_parquet
from dialtally.llm.texts import to_binary_array
from dialtally.llm.tokenizing import ID_TYPE, Encoder
from dialtally.operators.ordering import with_row_number
from dialtally.small_tables import create_literal_table

_SLOT_SCHEMA = "length: long, first_rank: long, pieces: long, bins: long, first_sequence: long, offset: long"


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and packed ``token_ids`` for each piece.
    A long document's first piece holds the remainder, and the rest are full length. Null or empty
    text produces one piece containing only the end token. Each row is a separate document, even
    if its id is duplicated or null. Other columns are ignored.
    """
    id_bytes = ID_TYPE.itemsize
    token_count = integer_divide(F.octet_length("ids").cast("long"), F.lit(id_bytes))
    last_piece = integer_divide(token_count - 1, F.lit(capacity))
    end = token_count - (last_piece - F.col("piece")) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    first_byte = (start * id_bytes + 1).cast("int")
    byte_count = ((end - start) * id_bytes).cast("int")
    return (
        documents.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .mapInArrow(partial(_encode_packed_ids, encoder), "doc_id long, ids binary")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece.cast("int"))))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", first_byte, byte_count).alias("token_ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_groups: int = 384,
    small_fraction: float = 1 / 4,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Lengths
    above ``small_fraction`` of the capacity are rounded up to at most ``max_groups`` sizes. Pieces
    of equal length are assigned in id order, and duplicate rows each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Empty input
    produces no rows.
    """
    row = F.struct("*").alias("row")
    keyed = pieces.drop("sequence_id", "offset").select(row)
    keyed = materialize_to_parquet(
        keyed.withColumn("key", F.monotonically_increasing_id()), "pieces"
    )
    lengths = keyed.select("key", "row.doc_id", "row.piece", "row.length")

    histogram = dict(lengths.groupBy("length").count().take(capacity + 1))
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    runs = plan_bins(histogram, capacity, max_groups, int(capacity * small_fraction))
    slots = create_literal_table(
        pieces.sparkSession, _generate_slots(runs), _SLOT_SCHEMA
    )

    # Assign consecutive ranks round-robin to spread a document's copies across sequences.
    slot_index = F.col("position") - F.col("first_rank")
    offset = F.col("offset") + integer_divide(slot_index, F.col("bins")) * F.col(
        "length"
    )
    assignments = (
        with_row_number(lengths, ["length"], ["doc_id", "piece", "key"])
        .join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            "key",
            (F.col("first_sequence") + slot_index % F.col("bins")).alias("sequence_id"),
            offset.alias("offset"),
        )
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into sequences with ``doc_ids``, ``lengths`` and packed ``token_ids``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def _encode_packed_ids(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, encoded in encoder.encode(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_binary_array(*encoded)}
        )


def _generate_slots(runs: list[BinRun]) -> Iterator[dict[str, int]]:
    """Yield the rank range, sequence range and start offset for each run and piece length."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for bin_count, lengths in runs:
        offset = 0
        for length, pieces_per_bin in Counter(lengths).items():
            yield {
                "length": length,
                "first_rank": assigned_counts[length] + 1,
                "pieces": bin_count * pieces_per_bin,
                "bins": bin_count,
                "first_sequence": first_sequence,
                "offset": offset,
            }
            assigned_counts[length] += bin_count * pieces_per_bin
            offset += length * pieces_per_bin
        first_sequence += bin_count
