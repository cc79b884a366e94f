"""A word-level hidden Markov language model that computes the exact log probability of each document.

A text is tokenized into words, with A-Z lowercased, followed by an end token. A hidden state emits a word class, and
the class emits one of its words in proportion to their counts. Each frequent word has its own class. Other words are
bucketed into spelling classes by their first and last letters. Each spelling class also has an out-of-vocabulary
entry, which is less likely than any observed word in the class.

The HMM therefore has a fixed size and is broadcast, while the vocabulary, which keeps the count of every word however
rare, remains a DataFrame and is joined. Words are keyed by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.corpus import (
    BLOCK_BYTES,
    DocumentBlocks,
    arrow_schema,
    held_out,
    map_batches,
    read_corpus_table,
    materialize,
    select_texts,
)
from skyledger.llm.hidden_markov import SYMBOL_TYPE, HiddenMarkov, baum_welch
from skyledger.llm.words import TokenizedTexts, hash_strings
from skyledger.operators.frames import aggregate

# Pseudocount for the out-of-vocabulary entry of each spelling class.
UNKNOWN_COUNT = 0.5

_SPELLING_BITS = 13
_SPELLING_CLASSES = 1 << _SPELLING_BITS
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts. `codes` indexes arrays with one entry per distinct token."""

    keys: np.ndarray
    spelling_classes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        words = TokenizedTexts.of(texts, fold_case=True)
        # Words never contain a newline, so it is safe to use as the end token.
        spellings = pa.concat_arrays(
            [words.spellings, pa.array(["\n"], words.spellings.type)]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(spellings) - 1)
        keys = hash_strings(spellings).view(np.int64)
        return cls(
            keys,
            _spelling_classes(spellings),
            codes,
            ragged.lengths_to_offsets(words.counts + 1),
        )

    def classes(self, frequent_keys: np.ndarray) -> np.ndarray:
        """Return the class of each distinct token, given the sorted keys of the frequent words."""
        frequent_classes = _lookup(
            self.keys, frequent_keys, _SPELLING_CLASSES + np.arange(len(frequent_keys))
        )
        return np.where(
            frequent_classes > 0, frequent_classes, self.spelling_classes
        ).astype(SYMBOL_TYPE)


def _spelling_classes(spellings: pa.Array) -> np.ndarray:
    """Hash each word's first two and last two bytes, which hint at its language and inflection."""
    content, offsets = ragged.unpack(spellings)
    first, last = offsets[:-1], offsets[1:] - 1
    affix_idx = np.stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last], axis=1
    )
    return (
        content[affix_idx].view("<u4")[:, 0] * np.uint32(0x9E3779B1)
        >> 32 - _SPELLING_BITS
    ).astype(np.int16)


def _lookup(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each key, or 0 if the key is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


@dataclass(frozen=True)
class Scorer:
    """The fixed-size part of a model, which is broadcast for scoring."""

    chain: HiddenMarkov
    frequent: np.ndarray
    class_tokens: np.ndarray
    n_tokens: int
    n_distinct: int

    def score(self, tokens: Tokens, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each text's token counts and scores, given the training count of each distinct token."""
        classes = tokens.classes(self.frequent)
        class_totals = self.class_tokens[classes] + UNKNOWN_COUNT * (
            classes < _SPELLING_CLASSES
        )
        within_class_probs = np.maximum(counts, UNKNOWN_COUNT) / class_totals
        unigram_probs = (counts + 1) / (self.n_tokens + self.n_distinct + 1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return ragged.row_totals(values[tokens.codes], tokens.offsets)

        class_log_likelihoods = self.chain.log10_likelihoods(
            classes[tokens.codes], tokens.offsets
        )
        return {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_per_text(counts > 0),
            "base_score": sum_per_text(np.log10(unigram_probs)),
            "score": class_log_likelihoods + sum_per_text(np.log10(within_class_probs)),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `vocabulary` has the `key` and `count` of every training token."""

    scorer: Scorer
    vocabulary: DataFrame

    def score(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each row.

        `score` is the model's log10 probability of the whole text, regardless of length. `base_score` is a unigram
        baseline with add-one smoothing. A null or empty text is scored as just the end token. Duplicate rows and
        null ids are scored like any other, and other columns are ignored.
        """
        blocks = DocumentBlocks.of(documents, block_bytes)
        scorer = documents.sparkSession.sparkContext.broadcast(self.scorer)
        schema = arrow_schema(_SCORES_SCHEMA)

        def extract_keys(block: pa.Table) -> pa.Table:
            keys = Tokens.of(block["text"]).keys
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

        def score_block(block: pa.Table, block_vocab: pa.Table) -> pa.Table:
            tokens = Tokens.of(block["text"])
            block_vocab = block_vocab.sort_by("key")
            counts = _lookup(
                tokens.keys,
                block_vocab["key"].to_numpy(),
                block_vocab["count"].to_numpy(),
            )
            return pa.table(
                {"doc_id": block["doc_id"], **scorer.value.score(tokens, counts)},
                schema,
            )

        block_keys = blocks.grouped().applyInArrow(
            extract_keys, "block int, key bigint"
        )
        block_vocab = block_keys.join(self.vocabulary.select("key", "count"), "key")
        return (
            blocks.grouped()
            .cogroup(blocks.grouped(block_vocab))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def _count_tokens(portion: pa.RecordBatch) -> dict[str, np.ndarray]:
    tokens = Tokens.of(portion["text"])
    counts = np.bincount(tokens.codes, minlength=len(tokens.keys))
    used = counts > 0
    return {
        "key": tokens.keys[used],
        "spelling_class": tokens.spelling_classes[used],
        "count": counts[used],
    }


def _word_classes(
    vocabulary: DataFrame, frequent_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys of the frequent words, and each class's token count and distinct word count."""
    top_words = (
        vocabulary.orderBy(F.desc("count"), "key")
        .limit(frequent_words)
        .toArrow()
        .sort_by("key")
    )
    by_spelling = aggregate(
        vocabulary, "spelling_class", tokens="sum(count)", words="count(1)"
    ).toArrow()
    sizes = np.zeros((_SPELLING_CLASSES + len(top_words), 2), np.int64)
    sizes[by_spelling["spelling_class"].to_numpy()] = np.column_stack(
        [by_spelling["tokens"], by_spelling["words"]]
    )
    frequent_sizes = np.column_stack(
        [top_words["count"], np.ones(len(top_words), np.int64)]
    )
    np.subtract.at(sizes, top_words["spelling_class"].to_numpy(), frequent_sizes)
    sizes[_SPELLING_CLASSES:] = frequent_sizes
    return top_words["key"].to_numpy(), sizes[:, 0], sizes[:, 1]


def train_language_model(
    documents: DataFrame,
    n_states: int = 16,
    passes: int = 5,
    frequent_words: int = 8192,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary from all documents, then fit the HMM to them with `passes` Baum-Welch iterations.

    Null texts are treated as empty, and duplicate rows are counted each time. With empty input, every token is out of
    vocabulary and all classes are equally likely.
    """
    if _SPELLING_CLASSES + frequent_words > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError("frequent_words leaves no room among the 16-bit word classes")
    texts = select_texts(documents).select("text")
    partial = map_batches(
        texts,
        _count_tokens,
        "key bigint, spelling_class smallint, count bigint",
        limit=BLOCK_BYTES,
    )
    vocabulary = materialize(
        aggregate(
            partial, "key", spelling_class="min(spelling_class)", count="sum(count)"
        ),
        "vocabulary",
    )
    frequent_keys, class_tokens, class_words = _word_classes(vocabulary, frequent_words)

    def encode_classes(portion: pa.RecordBatch) -> dict[str, pa.Array]:
        tokens = Tokens.of(portion["text"])
        return {
            "symbols": ragged.pack(
                tokens.classes(frequent_keys)[tokens.codes], tokens.offsets
            )
        }

    sequences = materialize(
        map_batches(texts, encode_classes, "symbols binary"), "word-classes"
    )
    frequencies = (class_tokens + 1 / len(class_tokens)) / (class_tokens.sum() + 1)
    hmm = baum_welch(sequences, frequencies, n_states, passes, seed)
    scorer = Scorer(
        hmm,
        frequent_keys,
        class_tokens,
        int(class_tokens.sum()),
        int(class_words.sum()),
    )
    return LanguageModel(scorer, vocabulary)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov model trained on six of seven folds."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=7, fold=2)
    model = train_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.scorer.n_tokens).cast("bigint")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )
