"""Score full texts with a gated recurrent language model and a unigram baseline.

Tokens are ASCII-lowercased words, plus an end token after each text. The network predicts the end
token and the most frequent words directly. The probability of any other word is that of its
*spelling group* (a hash bucket of its first two bytes) times its smoothed share of the group's
count. Every word therefore has a probability, and the probabilities sum to 1 over all known words
and one unknown word per group.

The word count table grows with the corpus and stays distributed. Only a bounded subset is
broadcast; rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.llm.batches import Columns, flat_map_arrow, split_batch
from dosetally.llm.hashing import hash_spans
from dosetally.llm.recurrent import END, GatedNetwork, NetworkShape
from dosetally.llm.training import load_weights, save_weights, train_round
from dosetally.llm.words import (
    Words,
    sizes_to_bounds,
    byte_slices,
    list_bounds,
    segment_sums,
    text_bytes,
)
from dosetally.workspace import checkpoint

# Additive smoothing pseudocount, applied to every word including the unknown word.
_PRIOR = 0.5
_SPELLING_BYTES = 2
_MAX_BROADCAST_WORD_LENGTH = 64
# Words are counted and looked up in chunks of this size to bound the per-word arrays.
_CHUNK_BYTES = 2**22
# The network needs only two bytes per token, so use larger chunks to batch long texts with others.
_NETWORK_BYTES = 2**25


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Training makes one pass over the texts. Each round splits its subset into shards of about
    ``shard_tokens`` tokens, and each shard trains for ``steps`` steps on windows of ``window``
    tokens. ``broadcast_words`` caps the number of word counts that are broadcast.
    """

    shape: NetworkShape = NetworkShape()
    spelling_groups: int = 256
    broadcast_words: int = 2**18
    rounds: int = 4
    shard_tokens: int = 400_000
    steps: int = 100
    window: int = 16
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.spelling_groups < self.shape.units <= 2**16:
            raise ValueError(
                "the units must outnumber the spelling groups, and fit in 16 bits"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast subset of the word counts. Unit order is end token, spelling groups, then words."""

    words: pa.Array
    counts: np.ndarray
    unit_masses: np.ndarray
    spelling_groups: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    def ranks(self, word_array: pa.Array) -> np.ndarray:
        """Return each word's index in the broadcast words, or ``len(self.words)`` if absent."""
        return pc.index_in(word_array, self.words).fill_null(len(self.words)).to_numpy()

    def units(self, words: Words, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and a mask of words that use their spelling group's unit."""
        unit_ids = ranks + (1 + self.spelling_groups)
        is_grouped = (unit_ids >= len(self.unit_masses)) | (ranks == len(self.words))
        unit_ids[is_grouped] = 1 + _spelling_groups(
            words.data,
            words.starts[is_grouped],
            words.ends[is_grouped],
            self.spelling_groups,
        )
        return unit_ids.astype(np.uint16), is_grouped


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary, and the count ``n`` of every training ``word``."""

    settings: ModelSettings
    weights: np.ndarray
    vocabulary: Vocabulary
    word_counts: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.word_counts.write.parquet(f"{path}/counts")
        metadata = asdict(self.settings) | {"n_texts": self.vocabulary.n_texts}
        save_weights(
            self.word_counts.sparkSession, f"{path}/network", self.weights, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model."""
        weights, metadata = load_weights(spark, f"{path}/network")
        n_texts = metadata.pop("n_texts")
        shape = NetworkShape(**metadata.pop("shape"))
        settings = ModelSettings(shape, **metadata)
        counts_df = spark.read.parquet(f"{path}/counts")
        return cls(
            settings,
            weights,
            _build_vocabulary(counts_df, n_texts, settings),
            counts_df,
        )


def train_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Compute word counts, then train the network on all texts without truncation.

    A null text is treated as empty and yields only an end token. Duplicate rows (same id and text)
    all contribute to the counts, but are deduplicated for network training. Count ties are broken
    by byte order when assigning units. With empty input, all spelling groups and the end token are
    equally likely.
    """
    texts_df = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).alias("id")
    )
    counts_df = flat_map_arrow(
        texts_df.select("text"), _count_words, "word binary, n long", _CHUNK_BYTES
    )
    counts_df = checkpoint(
        counts_df.groupBy("word").agg(F.sum("n").alias("n")), free_shuffles=True
    )
    vocabulary = _build_vocabulary(counts_df, texts_df.count(), settings)
    # Training only needs words that may have their own unit, and a shorter list speeds up lookups.
    top_words = pa.concat_arrays([vocabulary.words[: settings.shape.units]])
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        replace(vocabulary, words=top_words)
    )

    def encode_batch(texts: pa.Array, keys: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts))
        unit_ids, _ = vocabulary_bc.value.units(
            words, vocabulary_bc.value.ranks(words.to_arrow())
        )
        tokens, bounds = _append_end_tokens(unit_ids, words)
        return {"key": keys, "tokens": byte_slices(tokens, bounds * tokens.itemsize)}

    keyed_df = texts_df.select(
        "text", F.xxhash64(F.lit(settings.seed), "id", "text").alias("key")
    )
    assigned_round = F.pmod(F.hash("key"), F.lit(settings.rounds))
    weights = GatedNetwork.untrained(
        settings.shape, vocabulary.unit_masses, settings.seed
    ).weights
    for round_idx in range(settings.rounds):
        round_df = keyed_df.filter(assigned_round == round_idx)
        examples_df = flat_map_arrow(
            round_df, encode_batch, "key long, tokens binary", _CHUNK_BYTES
        )
        n_shards = vocabulary.n_tokens // (settings.rounds * settings.shard_tokens) + 1
        weights = train_round(
            examples_df, n_shards, weights, partial(_train_shard, settings)
        )
    return LanguageModel(settings, weights, vocabulary, counts_df)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` sums
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens using exact training counts, and
    ``n_known`` counts the tokens with ``c > 0``. A null or blank text has only the end token. Rows
    are scored independently, even with null or duplicate ids. Other columns are ignored, and empty
    input produces empty output.
    """
    model_state = model.vocabulary, model.settings.shape, model.weights
    model_bc = docs.sparkSession.sparkContext.broadcast(model_state)

    def score(texts: pa.Array, ids: pa.Array) -> Columns:
        vocabulary, shape, weights = model_bc.value
        return {
            "id": ids,
            **_score_batch(texts, vocabulary, GatedNetwork(shape, weights)),
        }

    schema = (
        f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, n_known long, "
        "base_score double, score double, rare_words array<binary>"
    )
    scored_df = flat_map_arrow(
        docs.select(text_column, id_column), score, schema, _NETWORK_BYTES
    )
    scored_df = checkpoint(scored_df.withColumn("row", F.monotonically_increasing_id()))

    # Words missing from the broadcast were scored as unknown. Correct for those seen in training.
    rare_words_df = scored_df.select("row", F.explode("rare_words").alias("word"))
    # Force a sort-merge join: Spark estimates both sides from their source texts, far too low,
    # and might otherwise broadcast one.
    matched_df = rare_words_df.join(model.word_counts.hint("merge"), "word")
    corrections_df = matched_df.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("n") / _PRIOR + 1)).alias("gain"),
    )
    correction = F.coalesce("gain", F.lit(0.0))
    return scored_df.join(corrections_df, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + correction).alias("base_score"),
        (F.col("score") + correction).alias("score"),
    )


def _count_words(texts: pa.Array) -> Columns:
    word_counts = Words.of(pc.ascii_lower(texts)).to_arrow().value_counts()
    return {"word": word_counts.field("values"), "n": word_counts.field("counts")}


def _build_vocabulary(
    counts_df: DataFrame, n_texts: int, settings: ModelSettings
) -> Vocabulary:
    n_groups = settings.spelling_groups
    group = F.pmod(F.xxhash64(F.substring("word", 1, _SPELLING_BYTES)), F.lit(n_groups))
    # Find the frequency cutoff for broadcasting from a histogram of log counts to avoid a sort.
    count_bin = F.floor(F.log2("n") * 8)
    histogram = (
        counts_df.groupBy(group.alias("group"), count_bin.alias("level"))
        .agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))
        .toArrow()
    )
    group_ids, bin_ids, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    n_words_at_or_above = np.cumsum(np.bincount(bin_ids, n_words)[::-1])
    min_bin = int((n_words_at_or_above > settings.broadcast_words).sum())
    top_words = counts_df.filter(
        (count_bin >= min_bin) & (F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    top_words = top_words.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    words = top_words["word"].combine_chunks()
    word_counts = top_words["n"].to_numpy()

    n_word_units = settings.shape.units - n_groups - 1
    data, bounds = text_bytes(words[:n_word_units])
    word_masses = word_counts[:n_word_units] + _PRIOR
    excluded_masses = np.bincount(
        _spelling_groups(data, bounds[:-1], bounds[1:], n_groups), word_masses, n_groups
    )
    group_masses = (
        np.bincount(group_ids, n_tokens + _PRIOR * n_words, n_groups)
        - excluded_masses
        + _PRIOR
    )
    padding = np.full(n_word_units - len(word_masses), 1e-9)
    return Vocabulary(
        words=words.cast(pa.large_binary()),
        counts=np.append(word_counts, 0),
        unit_masses=np.concatenate(
            [[n_texts + _PRIOR], group_masses, word_masses, padding]
        ),
        spelling_groups=n_groups,
        n_texts=n_texts,
        n_tokens=int(n_tokens.sum()) + n_texts,
        n_distinct=int(n_words.sum()) + (n_texts > 0),
    )


def _spelling_groups(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_groups: int
) -> np.ndarray:
    hashes = hash_spans(data, starts, np.minimum(ends, starts + _SPELLING_BYTES))
    return hashes.view(np.int64) % n_groups


def _append_end_tokens(
    unit_ids: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit ids with an end token after each text, and the updated per-text bounds."""
    return np.insert(unit_ids, words.bounds[1:], END), sizes_to_bounds(words.counts + 1)


def _train_shard(settings: ModelSettings, weights: np.ndarray, shard: pa.Table) -> None:
    tokens = text_bytes(shard["tokens"].combine_chunks())[0].view(np.uint16)
    network = GatedNetwork(settings.shape, weights)
    network.learn(tokens, settings.window, settings.steps, settings.learning_rate)


def _score_batch(
    texts: pa.Array, vocabulary: Vocabulary, network: GatedNetwork
) -> Columns:
    """Score a batch of texts, treating words outside the broadcast vocabulary as unknown."""
    chunks = split_batch(pa.record_batch({"text": texts}), _CHUNK_BYTES)
    batch = pa.concat_batches(
        [_look_up_units(chunk["text"], vocabulary) for chunk in chunks]
    )
    tokens = batch["tokens"].flatten().to_numpy()
    network_scores = network.log_likelihoods(
        tokens, list_bounds(batch["tokens"])
    ) / math.log(10)
    columns = dict(zip(batch.column_names, batch.columns))
    return {**columns, "score": network_scores + batch["log_shares"].to_numpy()}


def _look_up_units(texts: pa.Array, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Return each text's unit ids and the score terms that depend only on word counts."""
    words = Words.of(pc.ascii_lower(texts))
    word_array = words.to_arrow()
    ranks = vocabulary.ranks(word_array)
    unit_ids, is_grouped = vocabulary.units(words, ranks)
    is_rare = ranks == len(vocabulary.words)
    n_rare = segment_sums(is_rare, words.bounds)

    log_masses = np.log10(vocabulary.counts + _PRIOR)[ranks]
    log_total = math.log10(vocabulary.n_tokens + _PRIOR * (vocabulary.n_distinct + 1))
    log_mass_sums = segment_sums(log_masses, words.bounds) + math.log10(
        vocabulary.n_texts + _PRIOR
    )
    log_shares = (log_masses - np.log10(vocabulary.unit_masses)[unit_ids]) * is_grouped
    tokens, bounds = _append_end_tokens(unit_ids, words)
    columns = {
        "tokens": pa.ListArray.from_arrays(bounds, tokens),
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare + (vocabulary.n_texts > 0),
        "base_score": log_mass_sums - (words.counts + 1) * log_total,
        "log_shares": segment_sums(log_shares, words.bounds),
        "rare_words": pa.ListArray.from_arrays(
            sizes_to_bounds(n_rare), word_array.filter(is_rare)
        ),
    }
    return pa.record_batch(columns)
