"""Candidate detection and feature extraction for the random forest secret classifier."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# Key and token prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "rk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
    "-----BEGIN",
)
# Base64 prefixes of private keys: RSA, elliptic curve (three forms), Ed25519 and OpenSSH.
# These identify a key whose PEM header and footer are missing, as after line deduplication.
PRIVATE_KEY_PREFIX_REGEX = (
    r"MII[\w+/]{3}IBA[AD]|MHcCAQEE|MIGkAgEB|MIGHAgEA|MC4CAQAw|b3BlbnNzaC1rZXktdjE"
)
# Keywords that indicate a secret, a benign identifier and a placeholder value, respectively.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
    "credential",
    "credentials",
    "auth",
    "bearer",
)
BENIGN_WORDS = (
    "commit",
    "sha",
    "md",
    "checksum",
    "digest",
    "hash",
    "etag",
    "id",
    "uuid",
    "revision",
    "build",
    "order",
    "invoice",
    "serial",
    "trace",
    "public",
    "fingerprint",
)
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "changeme",
    "your",
    "here",
    "insert",
    "redacted",
    "todo",
    "none",
    "null",
    "xxxx",
    "getenv",
    "environ",
)
# Path keywords typical of files with real secrets and of files with placeholders, respectively.
PRODUCTION_PATH_WORDS = (
    "env",
    "config",
    "settings",
    "prod",
    "deploy",
    "secrets",
    "credentials",
)
DEMO_PATH_WORDS = (
    "test",
    "tests",
    "example",
    "examples",
    "docs",
    "readme",
    "fixtures",
    "lock",
)

# One named group per kind of candidate. The syntax is valid in both Python and Arrow.
CANDIDATE_REGEX = "|".join(
    (
        r"(?P<private_key>-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:-?[^-])+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----)",
        rf"(?P<encoded_block>(?:{PRIVATE_KEY_PREFIX_REGEX}|MII)[\w+/]{{32,}}(?:\r?\n[\w+/]{{60,}})*"
        r"(?:={1,2}|\r?\n[\w+/]+={0,2}\r?(?m:$))?)",
        r"://[^\s:/@]{1,100}:(?P<url_password>[^\s/@]{4,200})@",
        rf"(?i:{'|'.join(SECRET_WORDS)})[\"']?[ \t]{{0,8}}(?:=>|:=|[:=])[ \t]{{0,8}}[\"']?"
        r"(?P<assignment>[^\s\"',;]{6,})",
        r"(?P<token>eyJ[\w-]{8,}(?:\.[\w-]{8,}){0,4}|[A-Za-z0-9][\w+/-]{15,}={0,2})",
    )
)
CONTEXT_CHARS = 60

_CANDIDATE_PATTERN = re.compile(CANDIDATE_REGEX, re.ASCII)
_PRIVATE_KEY_PREFIX_PATTERN = re.compile(PRIVATE_KEY_PREFIX_REGEX, re.ASCII)
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\d_A-Z]*")
_CHAR_CLASSES = (str.islower, str.isupper, str.isdigit, lambda char: True)
_MAX_WORD_LENGTH = 16


class Candidate(NamedTuple):
    """A potential secret: ``value`` at offset ``start``, with context ``before`` and ``after``."""

    kind: str
    start: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the non-overlapping candidate secrets in a text, using high-recall patterns."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield Candidate(match.lastgroup, start, text[start:end], before, after)


class FeatureExtractor:
    """Converts findings to feature vectors, using a dictionary of common words."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = frozenset(
            (*dictionary, *SECRET_WORDS, *BENIGN_WORDS, *PLACEHOLDER_WORDS)
        )
        self._letter_pairs = frozenset(
            p for word in self._dictionary for p in pairwise(word)
        )

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        """Return length, composition, transition, dictionary coverage, path and context features."""
        lowercased = value.lower()
        n_pairs = max(len(value) - 1, 1)
        char_counts = Counter(value)
        class_by_char = {
            c: next(i for i, predicate in enumerate(_CHAR_CLASSES) if predicate(c))
            for c in char_counts
        }
        char_classes = [class_by_char[char] for char in value]
        transitions = Counter(pairwise(char_classes))
        preceding_words = _words(before)[::-1]
        following_words = _words(after)
        return [
            len(value),
            -sum(n * math.log2(n / len(value)) for n in char_counts.values())
            / len(value),
            sum(char_counts[digit] for digit in string.hexdigits) / len(value),
            value.startswith(KEY_PREFIXES)
            or bool(_PRIVATE_KEY_PREFIX_PATTERN.match(value)),
            *(
                char_classes.count(class_id) / len(value)
                for class_id in range(len(_CHAR_CLASSES))
            ),
            sum(n for (a, b), n in transitions.items() if a != b) / n_pairs,
            transitions[0, 1] / n_pairs,
            (transitions[2, 0] + transitions[2, 1]) / n_pairs,
            sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / n_pairs,
            sum(pair in self._letter_pairs for pair in pairwise(lowercased)) / n_pairs,
            self._coverage(lowercased),
            any(word in lowercased for word in PLACEHOLDER_WORDS)
            or value[0] in "$<{[*",
            *(
                _contains_any(_words(path), keywords)
                for keywords in (PRODUCTION_PATH_WORDS, DEMO_PATH_WORDS)
            ),
            before.rstrip("\"' \t").endswith(("=", ":", ">")),
            before.endswith(":") and after.startswith("@"),
            *(
                _contains_any(preceding_words[:1], keywords)
                for keywords in (SECRET_WORDS, BENIGN_WORDS)
            ),
            *(
                _contains_any(preceding_words[:3] + following_words[:2], keywords)
                for keywords in (SECRET_WORDS, BENIGN_WORDS, PLACEHOLDER_WORDS)
            ),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words of three or more letters."""
        n_covered = covered_end = 0
        for start in range(len(value) - 2):
            for end in range(
                min(start + _MAX_WORD_LENGTH, len(value)),
                max(start + 2, covered_end),
                -1,
            ):
                if value[start:end] in self._dictionary:
                    n_covered = n_covered + end - max(start, covered_end)
                    covered_end = end
                    break
        return n_covered / len(value)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _contains_any(words: list[str], keywords: tuple[str, ...]) -> bool:
    return any(word in keywords for word in words)
