"""SentencePiece encoding with sampled segmentations, and decoding."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.batches import to_list_array, slice_by_size, split_text_batches
from milepost.llm.corpus import row_key, get_tokenizer_path, whole_text
from milepost.llm.gumbel import Sample, log_inclusion, search
from milepost.llm.lattice import Lattice, Vocabulary

MODEL_FILE = "piece_bpe_32k.model"
N_SAMPLES = 2
ALPHA = 0.5

_SAMPLE_SCHEMA = (
    "sample_no int, piece_ids array<int>, n_pieces int, log_prob double, "
    "perturbed_log_prob double, log_inclusion double, round_trips boolean"
)
# A larger lattice reuses more words but needs about 30 bytes of memory per byte of text. Search
# is fastest on a small slice of the lattice.
_LATTICE_BYTES = 2 << 20
_SEARCH_BYTES = 1 << 19
_ID_BATCH_SIZE = 1 << 20


def sample_encodings(
    docs: DataFrame,
    model_path: str | Path | None = None,
    n_samples: int = N_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``n_samples`` distinct segmentations of each full text, without replacement.

    Returns one row per sample, with ``doc_id``, ``sample_no`` (zero-based), ``piece_ids``,
    ``n_pieces`` and:

    - ``log_prob``: the natural log probability among all segmentations of the text. A larger
      ``alpha`` sharpens the distribution; 0 makes it uniform.
    - ``perturbed_log_prob``: ``log_prob`` plus Gumbel noise. Decreases with ``sample_no``.
    - ``log_inclusion``: the log inclusion probability, given the best unsampled score.
      Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.
    - ``round_trips``: whether decoding the ids reproduced the text.

    Sampling depends only on ``seed``, the id and the text, so duplicate rows get the same samples
    and a null id is a valid key. A text with fewer segmentations returns all of them. A null or
    empty text has one empty segmentation, and empty input gives empty output. Other columns are
    ignored, and there is no shuffle. Time and memory are linear in text length.

    ``model_path`` is read on the driver only and defaults to ``MODEL_FILE`` in the TOKENIZER_DIR
    directory.
    """
    if n_samples < 1:
        raise ValueError("At least one sample must be drawn.")
    vocab_broadcast = _broadcast_vocabulary(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocab_broadcast.value)
        for batch in batches:
            for lattice_slice in split_text_batches(batch["text"], _LATTICE_BYTES):
                lattice = Lattice.of(vocabulary, batch["text"][lattice_slice], alpha)
                for search_slice in split_text_batches(
                    batch["text"][lattice_slice], _SEARCH_BYTES
                ):
                    yield _sample_batch(
                        batch[lattice_slice][search_slice],
                        lattice.part(search_slice),
                        vocabulary,
                        n_samples,
                    )
                del lattice

    seeded = docs.select(
        "doc_id",
        whole_text().alias("text"),
        F.xxhash64(F.lit(seed), row_key("text")).alias("seed"),
    )
    return seeded.mapInArrow(encode, f"doc_id {seeded.dtypes[0][1]}, {_SAMPLE_SCHEMA}")


def decode(encoded: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column.

    Null arrays decode to null. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes become U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(encoded, model_path)

    @F.arrow_udf("binary")
    def decode_ids(piece_ids: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*vocab_broadcast.value)
        sizes = pc.list_value_length(piece_ids).to_numpy() + 1
        chunks = [
            vocabulary.spell(piece_ids[batch_slice])
            for batch_slice in slice_by_size(sizes, _ID_BATCH_SIZE)
        ]
        return pa.concat_arrays(chunks).cast(pa.binary())

    decoded = decode_ids(F.ifnull("piece_ids", F.array().cast("array<int>"))).cast(
        "string"
    )
    return encoded.withColumn(
        "text", F.when(F.isnotnull("piece_ids"), whole_text(decoded))
    )


def _broadcast_vocabulary(df: DataFrame, model_path: str | Path | None) -> Broadcast:
    vocabulary = Vocabulary.load(model_path or get_tokenizer_path(MODEL_FILE))
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


def _sample_batch(
    docs: pa.RecordBatch, lattice: Lattice, vocabulary: Vocabulary, n_samples: int
) -> pa.RecordBatch:
    texts = docs["text"].cast(pa.large_binary())
    samples = list(search(lattice, docs["seed"].to_numpy(), n_samples))
    threshold = np.empty(len(texts))
    for sample in samples:
        threshold[sample.texts] = sample.runner_up

    def to_record_batch(sample_no: int, sample: Sample) -> pa.RecordBatch:
        piece_ids = to_list_array(sample.pieces, sample.offsets)
        columns = {
            "doc_id": docs["doc_id"].take(sample.texts),
            "sample_no": np.full(len(sample.texts), sample_no, np.int32),
            "piece_ids": piece_ids,
            "n_pieces": pc.list_value_length(piece_ids),
            "log_prob": sample.log_prob,
            "perturbed_log_prob": sample.perturbed,
            "log_inclusion": log_inclusion(sample.log_prob, threshold[sample.texts]),
            "round_trips": pc.equal(
                vocabulary.spell(piece_ids), texts.take(sample.texts)
            ),
        }
        return pa.record_batch(columns)

    rows = pa.concat_batches(
        [to_record_batch(sample_no, sample) for sample_no, sample in enumerate(samples)]
    )
    return rows.take(
        np.argsort(np.concatenate([s.texts for s in samples]), kind="stable")
    )
