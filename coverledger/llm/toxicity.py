"""Score documents for toxicity based on the clauses matched by :mod:`clause_grammar`.

A document's evidence is the total match weight of its most toxic passage, so a long text neither
dilutes an attack nor accumulates a high score from scattered words. Training on labelled documents
extends the insult lexicon with words and stems, and calibrates evidence to a probability.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp, sqrt, xxhash64

from coverledger.concurrency import repartition_if_small
from coverledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    split_words,
    slice_text_batches,
)
from coverledger.llm.clause_grammar import GRAMMAR_WORDS, INSULTS, ClauseGrammar, Symbol
from coverledger.llm.documents import sanitized_text
from coverledger.sources.scratch import materialize

PASSAGE_TOKENS = 300
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A candidate term needs a minimum number of toxic texts and a minimum precision (toxic / total).
_MIN_DOCUMENTS = 3
_MIN_PRECISION = 0.7
_VOTES_PER_DOCUMENT = 5
_MIN_VOTERS = 2
_MIN_STEM_FAMILY_SIZE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts as ``sigmoid(intercept + slope * sqrt(evidence))``. Usable without training.

    ``insults`` maps lowercase words and stems (written ``stem*``) to their weights.
    """

    insults: Mapping[str, float] = field(default_factory=INSULTS.copy)
    intercept: float = -4.0
    slope: float = 6.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_clauses`` (matched), ``evidence`` and ``score`` per input row.

        The score depends only on the full text, so ids may be null or duplicated and other columns
        are ignored. A null or empty text gets the minimum score, like any text without a match.
        Identical texts get the same score, and empty input produces empty output.
        """
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        log_odds = self.intercept + self.slope * sqrt("evidence")
        score = 1 / (1 + exp(-log_odds))
        return _extract_evidence(repartition_if_small(texts), self.insults).withColumn(
            "score", score
        )

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 30_000,
        max_terms: int = 20_000,
    ) -> "ToxicityModel":
        """Return a copy of this model further trained on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Training samples at most ``max_labelled`` labels by a hash of the id, and considers at most
        ``max_terms`` words and stems. Null labels are ignored. Texts are deduplicated and count as
        toxic if any copy is labelled toxic. With no labels, the model is unchanged.
        """
        sample = _sample_labelled_texts(docs, labels, max_labelled)
        insults = {**self.insults, **_learn_insult_lexicon(sample, max_terms)}
        sqrt_evidence = F.round(sqrt("evidence"), 2)
        label_counts = (
            _extract_evidence(sample, insults)
            .groupBy(sqrt_evidence, "toxic")
            .count()
            .collect()
        )
        return ToxicityModel(
            insults, *_calibrate(sorted(label_counts), self.intercept, self.slope)
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return repartition_if_small(
        materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    )


def _learn_insult_lexicon(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn weights for terms that occur mostly in toxic texts and rank highest in several of them.

    The second condition excludes harmless words from a toxic text with many near-duplicates. Stems
    shared by several selected terms are also added, so that unseen word forms are matched too.
    """
    toxic, total = col("toxic"), col("total")
    candidates = (
        sample.mapInArrow(_count_terms, "term string, toxic bigint, total bigint")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .filter((toxic >= _MIN_DOCUMENTS) & (toxic >= _MIN_PRECISION * total))
        .select(
            "term",
            _wilson_lower_bound(toxic, total).alias("trust"),
            toxic / (total + 1),
        )
        .orderBy(desc("trust"), "term")
        .limit(max_terms)
        .collect()
    )
    wilson_scores = {term: score for term, score, _ in candidates}
    votes = sample.filter(toxic == 1).mapInArrow(
        partial(_vote_for_terms, wilson_scores), "term string"
    )
    vote_counts = votes.groupBy("term").count().filter(col("count") >= _MIN_VOTERS)
    selected_terms = {term for term, _ in vote_counts.collect()}
    stem_counts = Counter(
        f"{term[:n]}*"
        for term in selected_terms
        for n in STEM_LENGTHS
        if n <= len(term)
    )
    selected_terms.update(
        stem for stem, count in stem_counts.items() if count >= _MIN_STEM_FAMILY_SIZE
    )
    return {term: weight for term, _, weight in candidates if term in selected_terms}


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2."""
    return (successes + 2 - 2 * sqrt(successes * (trials - successes) / trials + 1)) / (
        trials + 4
    )


def _calibrate(
    label_counts: list[tuple], intercept: float, slope: float
) -> list[float]:
    """Fit logistic regression to (sqrt evidence, label, count), regularized to the given curve."""
    sqrt_evidence, label, count = np.array(label_counts, dtype=float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(sqrt_evidence)), sqrt_evidence])
    prior = np.array([intercept, slope])
    coefs, l2_penalty = prior, 0.5
    for _ in range(200):
        prob = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (count * (prob - label)) + l2_penalty * (coefs - prior)
        hessian = (
            features.T * count * prob * (1 - prob)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, 2 * np.abs(step).max())
    return coefs.tolist()


def _extract_evidence(texts: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Replace the ``text`` column with ``n_clauses`` and ``evidence``."""
    schema = f"{texts.drop('text').schema.toDDL()}, n_clauses bigint, evidence double"
    return texts.mapInArrow(partial(_match_clauses, ClauseGrammar(), insults), schema)


class _TokenizedTexts:
    """Lowercased word and punctuation tokens for a batch of texts. A line break ends a clause."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        chunks, chunk_offsets = split_words(
            pc.replace_substring(terminated, "\n", " . ")
        )
        # Each regex runs once per distinct chunk. Closing quotes move before the full stop.
        normalized = pc.utf8_lower(chunks.dictionary)
        for pattern, replacement in (
            (r"n['’]t\b", " not"),
            (r'([.!?]+)(["”»])', r"\2\1"),
            (r"[^\pL\pN\pM]", r" \0 "),
        ):
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        tokens, token_offsets = split_words(normalized)

        chunk_idx = chunks.indices.to_numpy()
        lengths = np.diff(token_offsets)[chunk_idx]
        self.vocabulary = tokens.dictionary
        self.word = tokens.indices.to_numpy()[
            concat_ranges(token_offsets[chunk_idx], lengths)
        ]
        self.doc = offsets_to_row_indices(lengths_to_offsets(lengths)[chunk_offsets])

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length (null where a word is too short)."""
        yield self.vocabulary
        lengths = pc.utf8_length(self.vocabulary)
        for length in reversed(STEM_LENGTHS):
            eligible_words = pc.if_else(
                pc.greater_equal(lengths, length), self.vocabulary, None
            )
            stems = pc.utf8_slice_codeunits(eligible_words, 0, length)
            yield pc.binary_join_element_wise(stems, "*", "")

    def best_terms(self, weights: Mapping[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and weight of the highest-weighted term for each vocabulary word."""
        indices = np.stack(
            [_lookup_word_indices(terms, weights) for terms in self.terms()]
        )
        values = np.array([*weights.values(), 0.0])
        best_idx = np.take_along_axis(
            indices, values[indices].argmax(axis=0)[None], axis=0
        )[0]
        return best_idx, values[best_idx]


def _lookup_word_indices(words: pa.Array, lexicon: Mapping) -> np.ndarray:
    """Return each word's index among the keys of ``lexicon``, or -1 if it is missing."""
    return (
        pc.index_in(words, pa.array(list(lexicon), words.type)).fill_null(-1).to_numpy()
    )


def _distinct_pairs(
    doc_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_idx << 32 | item_idx)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_clauses(
    grammar: ClauseGrammar,
    insults: Mapping[str, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    symbol_by_word = {
        word: symbol
        for symbol, words in GRAMMAR_WORDS.items()
        for word in words.split()
    }
    for docs in slice_text_batches(batches):
        tokens = _TokenizedTexts(docs["text"])
        _, insult_weights = tokens.best_terms(insults)
        vocab_symbols = np.array([*symbol_by_word.values(), Symbol.WORD], np.int8)[
            _lookup_word_indices(tokens.vocabulary, symbol_by_word)
        ]
        vocab_symbols[(vocab_symbols == Symbol.WORD) & (insult_weights > 0)] = (
            Symbol.INSULT
        )
        vocab_weights = np.where(vocab_symbols == Symbol.INSULT, insult_weights, 1.0)

        # Only a clause with an insult or a violent verb can match.
        symbols = vocab_symbols[tokens.word]
        clause_offsets = np.append(0, np.flatnonzero(symbols == Symbol.END) + 1)
        is_trigger = np.isin(vocab_symbols, [Symbol.INSULT, Symbol.KILL, Symbol.HARM])[
            tokens.word
        ]
        candidate_clauses = np.unique(
            np.searchsorted(clause_offsets, np.flatnonzero(is_trigger), "right") - 1
        )
        positions = concat_ranges(
            clause_offsets[candidate_clauses],
            np.diff(clause_offsets)[candidate_clauses],
        )
        weights = (
            grammar.weigh(symbols[positions]) * vocab_weights[tokens.word[positions]]
        )

        match_positions = positions[weights > 0]
        weights = weights[weights > 0]
        doc_idx = tokens.doc[match_positions]
        clause_doc_idx, _ = _distinct_pairs(
            doc_idx, np.searchsorted(clause_offsets, match_positions, "right")
        )
        evidence = np.zeros(len(docs))
        np.maximum.at(
            evidence,
            doc_idx,
            _passage_sums(match_positions + doc_idx * PASSAGE_TOKENS, weights),
        )
        yield (
            docs.drop_columns("text")
            .append_column(
                "n_clauses", pa.array(np.bincount(clause_doc_idx, minlength=len(docs)))
            )
            .append_column("evidence", pa.array(evidence))
        )


def _passage_sums(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights in the passage starting at each position, in fixed point to stay exact."""
    prefix_sums = lengths_to_offsets(np.rint(weights * 1e6).astype(np.int64))
    return (
        prefix_sums[np.searchsorted(positions, positions + PASSAGE_TOKENS)]
        - prefix_sums[:-1]
    ) / 1e6


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequencies of each word and stem."""
    for docs in slice_text_batches(batches):
        tokens = _TokenizedTexts(docs["text"])
        is_toxic = docs["toxic"].to_numpy() == 1
        word_doc_idx, word_idx = _distinct_pairs(tokens.doc, tokens.word)
        for terms in tokens.terms():
            terms = terms.dictionary_encode(null_encoding="encode")
            doc_idx, term_idx = _distinct_pairs(
                word_doc_idx, terms.indices.to_numpy()[word_idx]
            )
            count_by_term = partial(np.bincount, minlength=len(terms.dictionary))
            columns = [
                terms.dictionary,
                count_by_term(term_idx[is_toxic[doc_idx]]),
                count_by_term(term_idx),
            ]
            yield pa.record_batch(columns, ["term", "toxic", "total"]).drop_null()


def _vote_for_terms(
    trust: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one vote per text for each distinct term among its top words by Wilson score."""
    terms = pa.array(list(trust), pa.string())
    for docs in slice_text_batches(batches):
        tokens = _TokenizedTexts(docs["text"])
        term_idx, scores = (column[tokens.word] for column in tokens.best_terms(trust))
        hits = np.flatnonzero(scores > 0)
        hits = hits[np.lexsort((term_idx[hits], -scores[hits], tokens.doc[hits]))]
        doc_idx = tokens.doc[hits]
        is_top_k = (
            np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            < _VOTES_PER_DOCUMENT
        )
        yield pa.record_batch(
            {
                "term": terms.take(
                    _distinct_pairs(doc_idx[is_top_k], term_idx[hits[is_top_k]])[1]
                )
            }
        )
