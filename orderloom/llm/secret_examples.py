"""Synthetic labelled findings, as training data for teams that have not yet triaged their own.

All values are randomly generated in the formats of common credentials and of typical false
positives. None is a real secret.
"""

import string
import uuid
from collections.abc import Sequence
from random import Random

from orderloom.llm.secret_features import (
    DEMO_PATH_WORDS,
    PLACEHOLDER_WORDS,
    BENIGN_WORDS,
    KEY_PREFIXES,
    PRODUCTION_PATH_WORDS,
    SECRET_WORDS,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_synthetic_findings(
    words: Sequence[str], count: int = 4000, seed: int = 0
) -> list[tuple]:
    """Generate ``FINDINGS_SCHEMA`` rows, half of them secrets, with context built from ``words``."""
    generator = _FindingGenerator(list(words) or list(PLACEHOLDER_WORDS), seed)
    return [generator.finding(is_secret=i % 2 == 0) for i in range(count)]


class _FindingGenerator:
    def __init__(self, words: list[str], seed: int):
        self._words, self._random = words, Random(seed)
        self._pick, self._between = self._random.choice, self._random.randint

    def finding(self, is_secret: bool) -> tuple:
        prefix, value = self._secret() if is_secret else self._harmless()
        suffix = (
            "@"
            if "://" in prefix
            else '"' if prefix.endswith('"') else self._pick(["", "."])
        )
        before = f"{self._phrase(0, 6)} {prefix}"
        after = f"{suffix} {self._phrase(0, 4)}"
        if self._random.random() < 0.1:
            value = value.upper()
            before = before.upper()
            after = after.upper()
        # The path correlates with the label, but both classes occur under every kind of path.
        typical_dirs = PRODUCTION_PATH_WORDS if is_secret else DEMO_PATH_WORDS
        dirs = self._pick(
            [typical_dirs, PRODUCTION_PATH_WORDS + DEMO_PATH_WORDS, *[self._words] * 4]
        )
        return (
            value,
            before,
            after,
            f"{self._pick(dirs)}/{self._pick(self._words)}",
            is_secret,
        )

    def _secret(self) -> tuple[str, str]:
        secret_prefix = self._named(SECRET_WORDS)
        match self._between(0, 9):
            case 0 | 1 | 2:
                return self._pick(["", "", secret_prefix]), self._service_key()
            case 3 | 4 | 5:
                return secret_prefix, self._drawn(_HEX, 12, 64)
            case 6:
                return self._pick([secret_prefix, "Bearer "]), self._drawn(
                    _ALPHANUMERIC + "+/_-", 16, 64
                )
            case 7:
                return secret_prefix, self._password()
            case 8:
                return f"https://{self._pick(self._words)}:", self._drawn(
                    _ALPHANUMERIC, 8, 24
                )
        body = self._encoded_block(["MIIEvQIBAD", "MHcCAQEE"])
        pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        return "", self._pick([pem, body])

    def _harmless(self) -> tuple[str, str]:
        secret_prefix = self._named(SECRET_WORDS)
        benign_prefix = self._named(BENIGN_WORDS)
        match self._between(0, 10):
            case 0 | 1:
                digest = self._drawn(_HEX, 16, 64)
                random_uuid = uuid.UUID(self._drawn(_HEX, 32, 32))
                return self._pick(["", benign_prefix]), self._pick(
                    [digest, digest, str(random_uuid)]
                )
            case 2:
                return self._pick(["", benign_prefix]), self._drawn(
                    string.digits, 16, 24
                )
            case 3:
                return benign_prefix, self._drawn(_ALPHANUMERIC + "+/", 16, 64)
            case 4 | 5 | 6:
                return self._pick(["", "", benign_prefix]), self._identifier()
            case 7:
                return secret_prefix, self._phrase(1, 3, self._pick(["", "_", "."]))
            case 8:
                # A certificate or a public key.
                return "", self._encoded_block(["MIIFazCCA1", "MIICIjANBg"])
        return self._pick([secret_prefix] * 4 + ["https://user:"]), self._dummy()

    def _service_key(self) -> str:
        prefix = self._pick(KEY_PREFIXES[:2] * 3 + KEY_PREFIXES[:-1])
        if prefix.isupper():
            digits = self._pick(["", "234567", string.digits])
            return prefix + self._drawn(string.ascii_uppercase + digits, 16, 16)
        n_segments = 3 if prefix == "eyJ" else 1
        return prefix + ".".join(
            self._drawn(_ALPHANUMERIC, 20, 50) for _ in range(n_segments)
        )

    def _encoded_block(self, prefixes: list[str]) -> str:
        encoded = self._pick(prefixes) + self._drawn(_ALPHANUMERIC + "+/", 54, 400)
        return "\n".join(
            encoded[offset : offset + 64] for offset in range(0, len(encoded), 64)
        )

    def _password(self) -> str:
        word_based = self._phrase(1, 2, "").title() + self._drawn(string.digits, 2, 4)
        random_chars = self._drawn(_ALPHANUMERIC, 2, 2) + self._drawn(
            _ALPHANUMERIC + "!#%&*", 6, 18
        )
        return self._pick(
            [word_based + self._pick(["", "!"]), random_chars, random_chars.lower()]
        )

    def _identifier(self) -> str:
        separator = self._pick(["", "", "", "_", "-", "/"])
        parts = []
        while len(separator.join(parts)) < 16:
            parts.append(self._pick(self._words))
        identifier = self._pick(
            [separator.join(parts), separator.join(map(str.title, parts))]
        )
        suffix = self._pick(["", "", "", separator + self._drawn(string.digits, 1, 4)])
        return (
            self._pick([identifier, identifier.capitalize(), identifier.upper()])
            + suffix
        )

    def _dummy(self) -> str:
        name = f"{self._pick(PLACEHOLDER_WORDS)}_{self._pick(SECRET_WORDS)}"
        env_var = f"{self._pick(self._words)}_{self._pick(SECRET_WORDS)}".upper()
        mask = self._pick("xX0*") * self._between(8, 32)
        masked_key = self._pick(KEY_PREFIXES[:-1]) + mask
        return self._pick(
            [name, f"<{name}>", f"[{name}]", f"${{{env_var}}}", mask, masked_key]
        )

    def _named(self, keywords: tuple[str, ...]) -> str:
        name = self._pick(["", "", f"{self._pick(self._words)}_"]) + self._pick(
            keywords
        )
        return name + self._pick(["=", "=", ' = "', '="', ": ", '": "', " = ", " "])

    def _phrase(self, min_words: int, max_words: int, separator: str = " ") -> str:
        return separator.join(
            self._random.choices(self._words, k=self._between(min_words, max_words))
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._between(min_length, max_length))
        )
