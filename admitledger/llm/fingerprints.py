"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the k smallest hashes of a text's distinct runs of five words.  The fingerprint of
several parts together is the k smallest of their hashes, so corpora can be sketched part by part.
Two fingerprints estimate how much of their joint text is common (resemblance), how much of the one
lies in the other (containment) and how many distinct shingles each text has.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from admitledger.llm.words import BETWEEN_SPACES, blocks, find_words, shingles

SHINGLE_WORDS = 5
#: Hashes kept; the standard error of a resemblance r is sqrt(r * (1 - r) / k), at most 0.032.
K = 256
#: Hashes are written with 48 bits.
_SPACE = float(1 << 48)

ESTIMATES = StructType().add("resemblance", DoubleType()).add("containment", DoubleType()).add("n_shingles", DoubleType())


def pack(hashes: np.ndarray) -> str:
    """Base64 text of sorted 48-bit hashes."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def sketch(texts: list[str | None], k: int = K) -> list[np.ndarray]:
    out = []
    for part in blocks(texts):
        words = find_words(texts[part], BETWEEN_SPACES, lower=True)
        out += [np.unique(s >> np.uint64(16))[:k] for s in shingles(words, SHINGLE_WORDS)]
    return out


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    return np.union1d(a, b)[:k]


def distinct(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) / ((float(a[k - 1]) + 1) / _SPACE)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of common shingles among those of both texts; 1 if neither has any."""
    both = merge(a, b, k)
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(both, common, assume_unique=True).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct(merge(a, b, k), k) / distinct(a, k))


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([pack(s) for s in sketch(texts.tolist())])


@F.pandas_udf(StringType())
def _merged(parts: pd.Series) -> pd.Series:
    def join(fingerprints):
        total = np.empty(0, np.uint64)
        for f in fingerprints:
            total = merge(total, unpack(f))
        return pack(total)
    return parts.map(join)


@F.pandas_udf(ESTIMATES)
def _compared(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    pairs = [(unpack(x or ""), unpack(y or "")) for x, y in zip(a, b)]
    return pd.DataFrame({"resemblance": [resemblance(x, y) for x, y in pairs],
                         "containment": [containment(x, y) for x, y in pairs],
                         "n_shingles": [distinct(x) for x, _ in pairs]})


@F.pandas_udf(StructType().add("fingerprint", StringType()).add("others", ArrayType(
    StructType().add("fingerprint", StringType()).add("resemblance", DoubleType()))))
def _compared_texts(*columns: pd.Series) -> pd.DataFrame:
    out = []
    for part in blocks(columns[0].tolist()):
        rows = list(zip(*(c.iloc[part] for c in columns)))
        texts = list({text: None for row in rows for text in row})
        sketches = dict(zip(texts, sketch(texts)))
        packed = {text: pack(s) for text, s in sketches.items()}
        out += [(packed[text], [{"fingerprint": packed[o], "resemblance": resemblance(sketches[text], sketches[o])} for o in others])
                for text, *others in rows]
    return pd.DataFrame(out, columns=["fingerprint", "others"])


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column.

    Words stand between white space and compare in lower case; a text of fewer than five words has
    one shingle.  Equal texts have equal fingerprints; null and wordless texts have the empty one.
    """
    return _fingerprint(text)


def compared_texts(text: Column | str, *others: Column | str) -> Column:
    """Struct of a text's ``fingerprint`` and, for each other text, its ``fingerprint`` and ``resemblance`` (``others``).

    The same as :func:`fingerprint` and :func:`compared`, in one pass that takes equal texts of neighbouring rows once.
    """
    return _compared_texts(text, *others)


def merged(parts: Column | str) -> Column:
    """Fingerprint of all texts together whose fingerprints are in an array column."""
    return _merged(parts)


def compared(a: Column | str, b: Column | str) -> Column:
    """Struct of the estimates for two fingerprint columns: resemblance, containment of a in b, shingles of a.

    Null counts as the empty fingerprint.
    """
    return _compared(a, b)
