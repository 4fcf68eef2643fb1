"""Find toxic passages as the maximal scoring segments of a text's token log-odds.

Averaging over a long text dilutes a few insults, whereas segment scoring detects them. Segment
scores are tested against the null distribution for clean texts of the same length, and the
resulting evidence is calibrated to a probability. Scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    as_lists,
    to_struct_array,
    counts_to_offsets,
    get_hash_slots,
)
from shelfrank.llm.corpus import deduplicate_documents, to_valid_utf8, texts_of
from shelfrank.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_maximal_segments,
)
from shelfrank.llm.words import (
    TokenizedTexts,
    compute_document_frequencies,
    rebatch_by_text_size,
)
from shelfrank.plans.lineage import checkpointed, materialize

_ASSESSMENT_SCHEMA = (
    "struct<score: double, evidence: double, "
    "passages: array<struct<start: long, end: long, score: double, p_value: double>>>"
)
_SCAN_SCHEMA = "toxic int, n_words long, scores array<double>"
_CLEAN, _TOXIC, _UNSEEN = 0, 1, 2
_BLOOM_HASH_BITS = 20
_COUNT_BATCH_BYTES = 4 << 20
_MINHASH_SHINGLE_SIZE = 5
_MAX_BACKGROUND_LOG_ODDS = -0.01
# Two pseudo-observations (clean with no evidence, toxic with strong evidence) keep calibration well defined.
_ANCHOR_EVIDENCE = (0.0, 20.0)
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id.
    The Dirichlet prior adds a pseudocount of ``prior`` documents to each token, split in proportion
    to class size. A token keeps its own log-odds if they reach ``min_log_odds`` and its
    log-likelihood ratio reaches ``min_support`` nats, limited to the top ``max_tokens`` by that
    ratio. All other tokens share slightly negative background log-odds.
    """

    max_examples: int = 200_000
    prior: float = 2.0
    min_log_odds: float = 2.0
    min_support: float = 6.0
    max_tokens: int = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the sorted token hashes, and the ``background`` log-odds of all other tokens.

    ``log_odds`` has three rows: with one clean example of the token left out, with one toxic example
    left out, and with the full counts. The first two allow leave-one-out scoring of training texts.
    """

    tokens: np.ndarray
    log_odds: np.ndarray
    background: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                get_hash_slots(self.tokens, _BLOOM_HASH_BITS),
                minlength=1 << _BLOOM_HASH_BITS,
            )
            > 0
        )

    def segments(
        self, words: TokenizedTexts, training_labels: np.ndarray
    ) -> Iterator[list[Segment]]:
        """Yield the maximal segments of each text. ``training_labels`` marks each as clean, toxic or unseen."""
        hashes = words.hashes()
        candidate_indices = np.flatnonzero(
            self._sieve[get_hash_slots(hashes, _BLOOM_HASH_BITS)]
        )
        lexicon_indices = np.minimum(
            np.searchsorted(self.tokens, hashes[candidate_indices]),
            len(self.tokens) - 1,
        )
        scores = self.log_odds[
            training_labels[words.texts_of(candidate_indices)], lexicon_indices
        ]
        is_positive_match = (
            self.tokens[lexicon_indices] == hashes[candidate_indices]
        ) & (scores > 0)
        bounds = np.searchsorted(
            candidate_indices[is_positive_match], words.bounds
        ).tolist()
        positions = candidate_indices[is_positive_match].tolist()
        scores = scores[is_positive_match].tolist()
        for start, stop in zip(bounds, bounds[1:]):
            yield find_maximal_segments(
                positions[start:stop], scores[start:stop], self.background
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the null distribution of segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float

    def assess(self, text: Column | str, significance: float = 0.01) -> Column:
        """Return a struct of ``score`` (probability that the text is toxic), ``evidence`` and ``passages``.

        ``passages`` lists all segments with a p-value of at most ``significance``. Offsets are in code
        points, end exclusive. Null or empty texts are scored as having no evidence.
        """

        def assess_texts(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [
                    self._assess(TokenizedTexts.folded(batch["text"]), significance)
                    for batch in batches
                ]
            )

        return F.arrow_udf(assess_texts, _ASSESSMENT_SCHEMA)(to_valid_utf8(text))

    def _assess(self, words: TokenizedTexts, significance: float) -> pa.StructArray:
        evidence, passage_counts, passages = [], [], []
        unseen_labels = np.full(len(words.counts), _UNSEEN)
        for length, segments in zip(
            words.counts.tolist(), self.lexicon.segments(words, unseen_labels)
        ):
            candidate_passages = [
                (*segment, self.chance.p_value(segment.score, length))
                for segment in segments
            ]
            significant_passages = [
                passage for passage in candidate_passages if passage[-1] <= significance
            ]
            evidence.append(
                self.chance.evidence([segment.score for segment in segments], length)
            )
            passage_counts.append(len(significant_passages))
            passages += significant_passages
        first, last, scores, p_values = np.array(passages).reshape(-1, 4).T
        starts, ends = words.code_points(np.concatenate([first, last]).astype(np.int64))
        passage_structs = to_struct_array(
            start=starts[: len(first)],
            end=ends[len(first) :],
            score=scores,
            p_value=p_values,
        )
        evidence = np.array(evidence)
        score = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return to_struct_array(
            score=score,
            evidence=evidence,
            passages=as_lists(passage_structs, counts_to_offsets(passage_counts)),
        )


def fit_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Other labels and unknown ids are ignored, and a document with both labels is treated as toxic.
    Without toxic examples, the model finds no passages and gives every text the same low score.
    """
    examples = _sample_training_examples(texts_of(docs), labels, config.max_examples)
    lexicon = _fit_lexicon(examples, config)
    scored_examples = checkpointed(
        examples.mapInArrow(partial(_scan_examples, lexicon=lexicon), _SCAN_SCHEMA)
    )
    total_score = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    clean_totals = scored_examples.where(F.col("toxic") == _CLEAN).agg(
        *map(F.sum, ("n_words", F.size("scores"), total_score))
    )
    null_distribution = ExtremeValueDistribution.fit(
        *(total or 0 for total in clean_totals.first()), config.min_log_odds
    )
    evidence_df = scored_examples.mapInArrow(
        partial(_compute_example_evidence, chance=null_distribution),
        "toxic int, evidence double",
    )
    targets, evidence = (column.to_numpy() for column in evidence_df.toArrow().columns)
    return ToxicityModel(lexicon, null_distribution, *_calibrate(evidence, targets))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score, evidence and passages for each document.

    Null texts are treated as empty. Rows with a null id are dropped, the rest are deduplicated by
    id, and other columns are ignored. Empty input produces an empty result.
    """
    return (
        texts_of(docs)
        .select("doc_id", model.assess("text").alias("found"))
        .select("doc_id", "found.*")
    )


def filter_non_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return deduplicate_documents(docs).where(model.assess("text")["score"] < threshold)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a sample of texts with their labels. Both broadcasts hold at most ``max_examples`` ids.

    A heavily duplicated toxic text would make all its words look toxic, so keep one example per
    class and MinHash value. This removes exact duplicates and most near-duplicates.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").try_cast("int").alias("toxic")
    )
    valid_labels = valid_labels.where(F.col("toxic").isin(_CLEAN, _TOXIC))
    sampled_labels = (
        valid_labels.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
            < max_examples
        )
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    minhashes = texts.join(F.broadcast(sampled_labels), "doc_id").mapInArrow(
        _compute_minhashes, "doc_id long, toxic int, family long"
    )
    deduplicated_labels = (
        minhashes.groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )
    return texts.join(F.broadcast(checkpointed(deduplicated_labels)), "doc_id")


def _fit_lexicon(examples: DataFrame, config: TrainingConfig) -> Lexicon:
    """Fit token log-odds from document frequencies, so repetition in one text cannot make a word toxic."""
    counts = materialize(
        examples.mapInArrow(_count_tokens, "token long, clean long, toxic long")
        .groupBy("token")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        clean=F.sum("clean"),
        toxic=F.sum("toxic"),
    )
    class_totals = np.array(
        [(counts.metrics[name] or 0) + 1 for name in ("clean", "toxic")]
    )
    clean_share, toxic_share = (class_totals / class_totals.sum()).tolist()

    def log_likelihood_ratio(clean: Column, toxic: Column) -> Column:
        clean_term, toxic_term = (
            F.when(
                count > 0, count * F.log(count / (share * (clean + toxic)))
            ).otherwise(0.0)
            for count, share in ((clean, clean_share), (toxic, toxic_share))
        )
        return clean_term + toxic_term

    def log_odds(clean: Column, toxic: Column) -> Column:
        smoothed_log_odds = F.log(
            (toxic / toxic_share + config.prior) / (clean / clean_share + config.prior)
        )
        meets_thresholds = (smoothed_log_odds >= config.min_log_odds) & (
            log_likelihood_ratio(clean, toxic) >= config.min_support
        )
        return F.when(meets_thresholds, smoothed_log_odds).otherwise(0.0)

    clean, toxic = F.col("clean"), F.col("toxic")
    clean_minus_one, toxic_minus_one = (
        F.greatest(count - 1, F.lit(0)) for count in (clean, toxic)
    )
    log_odds_variants = F.array(
        log_odds(clean_minus_one, toxic),
        log_odds(clean, toxic_minus_one),
        log_odds(clean, toxic),
    )
    selected_tokens = (
        counts.frame.withColumn("log_odds", log_odds_variants)
        .where(F.array_max("log_odds") > 0)
        .orderBy(log_likelihood_ratio(clean, toxic).desc(), "token")
        .limit(config.max_tokens)
        .toArrow()
    )
    tokens = selected_tokens["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    background_clean, background_toxic = (
        1
        - np.array(
            [selected_tokens[name].to_numpy().sum() for name in ("clean", "toxic")]
        )
        / class_totals
    )
    background = min(
        math.log(background_toxic / background_clean), _MAX_BACKGROUND_LOG_ODDS
    )
    return Lexicon(
        tokens[order],
        np.array(selected_tokens["log_odds"].to_pylist()).reshape(-1, 3)[order].T,
        background,
    )


def _calibrate(evidence: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of the labels on ``log1p(evidence)`` and return its intercept and slope."""
    evidence = np.append(evidence, _ANCHOR_EVIDENCE)
    targets = np.append(targets, (_CLEAN, _TOXIC))
    features = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles = TokenizedTexts.folded(batch["text"]).shingles(_MINHASH_SHINGLE_SIZE)
        minhashes = np.array(
            [
                text_shingles.min() if len(text_shingles) else 0
                for text_shingles in shingles
            ],
            np.uint64,
        )
        yield batch.select(["doc_id", "toxic"]).append_column(
            "family", pa.array(minhashes.view(np.int64))
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (_CLEAN, _TOXIC):
            for sub_batch in rebatch_by_text_size(
                [batch.filter(batch["toxic"].to_numpy() == label)], _COUNT_BATCH_BYTES
            ):
                words = TokenizedTexts.folded(sub_batch["text"])
                tokens, counts = compute_document_frequencies(
                    words.hashes(), words.counts
                )
                class_counts = {
                    "clean": counts * (label == _CLEAN),
                    "toxic": counts * (label == _TOXIC),
                }
                yield pa.record_batch({"token": tokens.view(np.int64), **class_counts})


def _scan_examples(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.folded(batch["text"])
        segments_per_text = lexicon.segments(words, batch["toxic"].to_numpy())
        scores = pa.array(
            [[segment.score for segment in segments] for segments in segments_per_text],
            pa.list_(pa.float64()),
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "n_words": words.counts, "scores": scores}
        )


def _compute_example_evidence(
    batches: Iterator[pa.RecordBatch], chance: ExtremeValueDistribution
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        evidence = map(
            chance.evidence, batch["scores"].to_pylist(), batch["n_words"].to_pylist()
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "evidence": pa.array(evidence, pa.float64())}
        )
