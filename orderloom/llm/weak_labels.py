"""Weak supervision for text quality: heuristic labelling functions and a label model.

The label model follows Dawid and Skene (1979): labellers vote independently given the true class,
and expectation-maximisation estimates their accuracies from their agreement, without ground truth.
"""

import string
from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    repeated,
    segment_sums,
)
from orderloom.llm.words import WordSpans, byte_lookup_table

JUNK, GOOD, ABSTAIN = 0, 1, 2

# Treat all non-ASCII bytes as letters so that non-Latin scripts are not flagged as noise.
LETTERS = byte_lookup_table(string.ascii_letters.encode() + bytes(range(128, 256)))
CAPITALS = byte_lookup_table(string.ascii_uppercase.encode())
PUNCTUATION = byte_lookup_table(string.punctuation.encode())
MARKUP = byte_lookup_table(b"#$%&*<=>\\^{|}~")


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on the fraction of words with any of ``faults``, abstaining between the thresholds."""

    name: str
    faults: tuple[str, ...]
    good_below: float
    junk_above: float


LABELLING_FUNCTIONS = (
    LabellingFunction("markup", ("markup",), 0.05, 0.2),
    LabellingFunction("shouting", ("shouted",), 0.1, 0.4),
    LabellingFunction("punctuation", ("overpunctuated", "letterless"), 0.1, 0.25),
    LabellingFunction("stutter", ("stuttered",), 0.1, 0.3),
    LabellingFunction("repetition", ("stuttered", "recurring"), 0.3, 0.7),
    LabellingFunction(
        "noise", ("markup", "shouted", "overpunctuated", "stuttered"), 0.15, 0.3
    ),
    LabellingFunction(
        "filler",
        ("markup", "shouted", "letterless", "stuttered", "recurring"),
        0.3,
        0.45,
    ),
)


def detect_word_defects(words: WordSpans) -> dict[str, np.ndarray]:
    """Return a boolean mask over the words for each defect type."""

    def count_per_word(byte_table: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(byte_table[words.data])
        return prefix_sums[words.ends] - prefix_sums[words.starts]

    n_letters = count_per_word(LETTERS)
    n_capitals = count_per_word(CAPITALS)
    word_keys = mix64(words.hashes, words.owners)
    repeats_recent_word = np.zeros(len(word_keys), bool)
    for lag in (1, 2):
        repeats_recent_word[lag:] |= word_keys[lag:] == word_keys[:-lag]
    ngrams, offsets = words.ngrams(4)
    starts_repeated_ngram = np.zeros(len(word_keys), bool)
    ngram_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))
    starts_repeated_ngram[ngram_starts] = repeated(
        mix64(ngrams, offsets_to_parent_indices(offsets))
    )
    return {
        "markup": count_per_word(MARKUP) > 0,
        "shouted": (n_capitals > 1) & (2 * n_capitals > n_letters),
        "overpunctuated": count_per_word(PUNCTUATION) > 1,
        "letterless": n_letters == 0,
        "stuttered": repeats_recent_word,
        "recurring": starts_repeated_ngram,
    }


def apply_labelling_functions(
    words: WordSpans, labellers: tuple[LabellingFunction, ...]
) -> np.ndarray:
    """Return the vote matrix of shape (texts, labellers). All abstain on a text with no words."""
    defect_masks = detect_word_defects(words)
    votes = np.full((len(words.counts), len(labellers)), ABSTAIN, np.int8)
    for column, labeller in enumerate(labellers):
        n_defective = segment_sums(
            np.any([defect_masks[name] for name in labeller.faults], axis=0),
            words.offsets,
        )
        votes[n_defective < labeller.good_below * words.counts, column] = GOOD
        # The + 1 prevents a single defective word from labelling a short text as junk.
        votes[n_defective > labeller.junk_above * words.counts + 1, column] = JUNK
    return votes


@dataclass(frozen=True)
class LabelModel:
    """``priors[c]`` is P(class c) and ``confusion[c, l, v]`` is P(labeller l votes v | class c)."""

    priors: np.ndarray
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of votes."""
        likelihoods = self.confusion[:, np.arange(votes.shape[1]), votes].prod(axis=2)
        joint = self.priors[:, None] * likelihoods
        return joint[GOOD] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.priors[:, None, None] * self.confusion[:, :, :ABSTAIN]
        return (joint[JUNK, :, JUNK] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the model by expectation-maximisation on distinct vote patterns weighted by ``counts``.

    Patterns with at least two junk votes are initialised as junk. A weak prior that labellers beat
    chance prevents ordinary texts from being classified as junk in a corpus that contains none.
    """
    one_hot_votes = np.eye(3)[patterns]
    prior_votes = np.array([[0.6, 0.3, 0.1], [0.05, 0.85, 0.1]])[:, None, :]
    prior_weight = 2 + 0.002 * counts.sum()
    p_good = ((patterns == JUNK).sum(axis=1) < 2).astype(float)
    while True:
        expected_counts = np.stack((1 - p_good, p_good)) * counts
        class_counts = expected_counts.sum(axis=1) + prior_weight
        vote_counts = (
            np.einsum("cp,plv->clv", expected_counts, one_hot_votes)
            + prior_weight * prior_votes
        )
        model = LabelModel(
            class_counts / class_counts.sum(), vote_counts / class_counts[:, None, None]
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            return model
