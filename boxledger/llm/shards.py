"""Read and write binary token shards, stored in training order.

A keyed permutation assigns each sequence a global *slot*. Shard ``n`` holds the slots starting at
``n * sequences_per_shard``, as raw little-endian token IDs with a fixed stride. A trainer can
therefore read the files sequentially without a shuffle buffer and resume from a single offset.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from boxledger.llm.arrays import lengths_to_offsets, concat_ranges, to_lists
from boxledger.llm.feistel import FeistelPermutation
from boxledger.llm.tokens import TOKENIZING_BYTES, Vocabulary
from boxledger.llm.workers import ship_package, text_slices, sanitize_text
from boxledger.session import create_scratch_session
from boxledger.sources.folders import Folder, store

_ROWS_PER_READ = 1024


@dataclass(frozen=True)
class TrainingShards:
    """A directory of training shards and its layout metadata."""

    uri: str
    id_type: str
    sequence_length: int
    sequences_per_shard: int
    n_sequences: int
    seed: int

    @classmethod
    def open(cls, spark: SparkSession, target: str) -> "TrainingShards":
        """Open a completed shard directory, which may have been moved since it was written."""
        folder = Folder(spark, target)
        return cls(**{**json.loads(folder.note()), "uri": folder.uri()})

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the shard index, which has one row per ``slot``.

        ``shard`` and ``byte_offset`` locate the sequence, ``sequence`` is its position in corpus
        order, ``n_tokens`` excludes padding, ``crc32`` covers the whole stride, and ``doc_ids``
        lists the documents that contributed tokens.
        """
        return spark.read.parquet(f"{self.uri}/index")

    def batches(self, start: int = 0, end: int | None = None) -> Iterator[np.ndarray]:
        """Yield 2D batches of training sequences in slot order, beginning at slot ``start``."""
        end = self.n_sequences if end is None else min(end, self.n_sequences)
        while start < end:
            shard, row = divmod(start, self.sequences_per_shard)
            shard_end = min(end, (shard + 1) * self.sequences_per_shard)
            fs, path = self.locate(shard)
            with fs.open_input_file(path) as source:
                source.seek(row * self.stride)
                for batch_start in range(start, shard_end, _ROWS_PER_READ):
                    n_rows = min(_ROWS_PER_READ, shard_end - batch_start)
                    ids = np.frombuffer(source.read(n_rows * self.stride), self.id_type)
                    yield ids.reshape(n_rows, self.sequence_length)
            start = shard_end

    def read(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Read each sequence's ``slot`` and ``ids`` from slot ``start`` on, one task per shard."""

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                slot = max(start, shard * self.sequences_per_shard)
                for ids in self.batches(slot, (shard + 1) * self.sequences_per_shard):
                    rows = np.arange(len(ids) + 1)
                    id_lists = to_lists(
                        ids.ravel().astype(np.int32), rows * self.sequence_length
                    )
                    yield pa.record_batch({"slot": slot + rows[:-1], "ids": id_lists})
                    slot += len(ids)

        ship_package(spark)
        first_shard = start // self.sequences_per_shard
        shards = spark.range(
            first_shard,
            self.n_shards,
            numPartitions=max(1, self.n_shards - first_shard),
        )
        return shards.mapInArrow(read_shards, "slot long, ids array<int>")

    def locate(self, shard: int) -> tuple[FileSystem, str]:
        fs, folder = FileSystem.from_uri(quote(self.uri, safe=":/@"))
        return fs, f"{folder}/shard-{shard:06d}.bin"


def write_training_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    target: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
    streams: int | None = None,
    waves: int = 4,
) -> TrainingShards:
    """Tokenize the documents and write their sequences to ``target``, shuffled using ``seed``.

    Each input partition concatenates its documents, each terminated by an EOS token, and splits
    them into sequences. The last sequence is padded with EOS, so no tokens are dropped. Output is
    byte-identical for the same partitions and seed. If ``streams`` is set, the documents are first
    repartitioned by key into that many sorted partitions. This costs a shuffle of the texts, but
    makes the output independent of row order and cluster size.

    Shards are written in up to ``waves`` passes, each sized for at least one shard per core. A pass
    reads the materialized sequences and shuffles only its own, so more passes need less shuffle
    space and less recomputation after an executor is lost. The output does not depend on ``waves``.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences.
    Duplicate rows are preserved, null keys appear as null in the index, and other columns are
    ignored. Empty input produces a completed directory with no shards. Raises ``FileExistsError``
    if ``target`` is already marked complete.
    """
    spark = documents.sparkSession
    folder = Folder(documents.sparkSession, target)
    if folder.is_finished():
        raise FileExistsError(f"{target} already holds training shards")
    ship_package(spark)
    df = documents.select(col(key).alias("key"), sanitize_text(text_col).alias("text"))
    if streams:
        df = df.repartition(streams, "key").sortWithinPartitions("key", "text")
    metadata_schema = (
        f"n_tokens long, doc_ids array<{df.schema['key'].dataType.simpleString()}>"
    )
    id_type = vocabulary.id_type

    # Materialize the sequences so that their numbering is stable across task retries.
    split_fn = partial(_split_into_sequences, vocabulary, id_type, sequence_length)
    sequences = df.mapInArrow(
        split_fn, f"part long, place long, {metadata_schema}, ids binary"
    )
    sequences = store(
        sequences, compression_level=6, reader=create_scratch_session(spark)
    )
    counts = dict(sorted(sequences.groupBy("part").count().collect()))
    partition_offsets = list(zip(counts, accumulate(counts.values(), initial=0)))
    offsets_df = broadcast(
        spark.createDataFrame(partition_offsets, "part long, first long")
    )
    numbered_df = sequences.join(offsets_df, "part").select(
        (col("first") + col("place")).alias("sequence"), "n_tokens", "doc_ids", "ids"
    )

    shards = TrainingShards(
        folder.uri(),
        id_type,
        sequence_length,
        sequences_per_shard,
        sum(counts.values()),
        seed,
    )
    index_schema = f"slot long, sequence long, {metadata_schema}"
    shard_ids = range(max(1, shards.n_shards))
    shards_per_wave = max(
        -(-len(shard_ids) // waves), spark.sparkContext.defaultParallelism
    )
    for start in shard_ids[::shards_per_wave]:
        _write_wave(
            numbered_df,
            index_schema,
            shards,
            shard_ids[start : start + shards_per_wave],
        )
    folder.mark_finished(json.dumps(asdict(shards)))
    return shards


def _write_wave(
    df: DataFrame, index_schema: str, shards: TrainingShards, wave: range
) -> None:
    """Write the shards whose IDs are in ``wave``, and append their slots to the index."""
    with_slots = df.mapInArrow(
        partial(_assign_slots, shards, wave), f"{index_schema}, ids binary"
    )
    # Slots are contiguous, so the range partition boundaries are known without sampling.
    partition_id = expr(f"int(slot div {shards.sequences_per_shard})") - wave.start
    partitioned = with_slots.repartitionById(
        len(wave), partition_id
    ).sortWithinPartitions("slot")
    index = partitioned.mapInArrow(
        partial(_write_shard, shards),
        f"{index_schema}, shard long, byte_offset long, crc32 long",
    )
    index.write.parquet(f"{shards.uri}/index", mode="append" if wave.start else "error")


def _split_into_sequences(
    vocabulary: Vocabulary, id_type: str, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Buffer the token IDs not yet emitted, along with their documents' keys and end offsets.
    ids, keys, ends, n_emitted = np.empty(0, id_type), None, np.empty(0, np.int64), 0

    def build_batch(count: int) -> pa.RecordBatch:
        starts = np.arange(count) * length
        stops = np.minimum(starts + length, len(ids))
        first_doc = np.searchsorted(ends, starts, "right")
        n_docs = np.searchsorted(ends, stops) - first_doc + 1
        rows = np.full((count, length), vocabulary.end_id, id_type)
        rows.ravel()[: stops[-1]] = ids[: stops[-1]]
        columns = {
            "part": np.full(count, TaskContext.get().partitionId()),
            "place": n_emitted + np.arange(count),
            "n_tokens": stops - starts,
            "doc_ids": to_lists(
                keys.take(concat_ranges(first_doc, n_docs)), lengths_to_offsets(n_docs)
            ),
            "ids": [row.tobytes() for row in rows],
        }
        return pa.record_batch(columns)

    for batch in batches:
        for chunk in text_slices(batch["text"], TOKENIZING_BYTES):
            new_ids, offsets = vocabulary.encode(batch["text"][chunk])
            ends = np.concatenate([ends, len(ids) + offsets[1:]])
            ids = np.concatenate([ids, new_ids.astype(id_type)])
            keys = (
                pa.concat_arrays([keys, batch["key"][chunk]])
                if keys
                else batch["key"][chunk]
            )
            if count := len(ids) // length:
                yield build_batch(count)
                next_doc = np.searchsorted(ends, count * length, "right")
                ids, keys, ends = (
                    ids[count * length :],
                    keys[next_doc:],
                    ends[next_doc:] - count * length,
                )
                n_emitted += count
    if len(ids):
        yield build_batch(1)


def _assign_slots(
    shards: TrainingShards, wave: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    permutation = FeistelPermutation(shards.n_sequences, shards.seed)
    # Spark's shuffle codec has no entropy coding, so it compresses token IDs poorly.
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        slots = permutation.forward(batch["sequence"].to_numpy())
        with_slots = batch.add_column(0, "slot", slots)
        shard = slots // shards.sequences_per_shard
        selected_idx = np.flatnonzero((wave.start <= shard) & (shard < wave.stop))
        for start in range(0, len(selected_idx), _ROWS_PER_READ):
            rows = with_slots.take(selected_idx[start : start + _ROWS_PER_READ])
            compressed = pa.array(
                [compress(ids) for ids in rows["ids"].to_pylist()], pa.binary()
            )
            yield rows.drop_columns("ids").append_column("ids", compressed)


def _write_shard(
    shards: TrainingShards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one sorted range of slots to a shard file and yield its index rows.

    Retries are idempotent: each attempt writes the same bytes to a temporary file, then renames it.
    """
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["slot"][0].as_py() // shards.sequences_per_shard
    fs, path = shards.locate(shard)
    folder = path.rpartition("/")[0]
    temp_name = f".{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    decompress = zstandard.ZstdDecompressor().decompress
    n_written = 0
    with fs.open_output_stream(f"{folder}/{temp_name}", buffer_size=1 << 20) as sink:
        for batch in chain([first_batch], batches):
            rows = n_written + np.arange(len(batch))
            if not np.array_equal(
                batch["slot"], shard * shards.sequences_per_shard + rows
            ):
                raise ValueError(f"the slots of shard {shard} are not consecutive")
            checksums = []
            for ids in map(decompress, batch["ids"].to_pylist()):
                sink.write(ids)
                checksums.append(zlib.crc32(ids))
            n_written += len(batch)
            yield (
                batch.drop_columns("ids")
                .append_column("shard", pa.array(np.full(len(batch), shard)))
                .append_column("byte_offset", pa.array(rows * shards.stride))
                .append_column("crc32", pa.array(checksums, pa.int64()))
            )
    fs.move(f"{folder}/{temp_name}", path)
