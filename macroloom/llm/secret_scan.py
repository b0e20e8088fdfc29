"""Detect credentials using regex patterns and a compression-based novelty score.

An identifier such as ``default_session_timeout`` consists of words that also occur in the corpus
or the surrounding code, so it compresses to a few bytes. A generated key does not. A string near
a sensitive keyword is therefore reported when its *novelty* is high: the bytes per character it
adds to its compressed context, using zstandard with a dictionary of corpus identifiers. The
compressed size of a long key is bounded by the entropy of its alphabet, so a string is also
reported if its novelty is close to that of a random string over the same alphabet.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from macroloom.llm.batches import (
    map_chunks,
    text_bytes,
    temp_column_name,
    with_batch_columns,
)
from macroloom.llm.words import byte_lengths, split_words, translate_bytes

# Secret kinds reported regardless of novelty: (regex, minimum length of its capture group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"

# Keywords that mark a line and its continuation lines as sensitive, alone or in an identifier.
SENSITIVE_WORDS = (
    "(?i:password|passwd|passphrase|pwd|secret|token|(?:api)?key|credential"
    "|authorization|auth|bearer|signature|cookie)"
)

# The "://user:" prefix that precedes a password in a URL.
URL_USER = r"://[A-Za-z0-9_.-]{1,64}:"

# Characters of context taken from each side of a candidate.
CONTEXT_LENGTH = 400

# Length limits for the lowercase dictionary words, so the dictionary cannot contain a whole key.
SHORTEST_WORD, LONGEST_WORD = 3, 14
LETTERS = bytes(
    byte if byte < 128 and chr(byte).isalnum() else 32 for byte in range(256)
)

# A string's alphabet is inferred by taking the first covering charset from each family it uses.
ALPHABETS = (
    ("234567", string.digits),
    ("abcdef", string.ascii_lowercase),
    ("ABCDEF", string.ascii_uppercase),
    ("+/",),
)

# Number of random strings averaged for the baseline novelty.
N_RANDOM = 4

_SENSITIVE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])){SENSITIVE_WORDS}[sS]?(?![a-z])[A-Za-z0-9_]*+"
    rf"|{URL_USER}(?=[^\s/@]{{1,256}}@)",
    re.ASCII,
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/][A-Za-z0-9+/_.~!#$%^&*-]*+=*")
_WRAPPED_BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{40,}+\r?\n[ \t]*+)+[A-Za-z0-9+/]++=*(?=\r?\n|\Z)"
)
_LINE = re.compile(r"^([^\S\n]*+)(\S[^\n]*)", re.MULTILINE)
_BLOCK_DELIMITER = re.compile(
    r"""-----BEGIN |"{3}|'{3}|`{3}|`|<<[-~]?["']?([A-Za-z_]\w*)"""
)
_PREFILTER_PATTERN = "|".join(
    [SENSITIVE_WORDS, URL_USER, *(p for p, _ in PATTERNS.values())]
)


@dataclass(frozen=True)
class NoveltyRule:
    """Settings for reporting strings of at least ``min_length`` characters by novelty.

    A string is reported if it adds at least ``min_novelty`` compressed bytes per character, or
    ``min_randomness`` times as many as a random string of the same alphabet and length.
    """

    dictionary: bytes = b""
    min_length: int = 12
    min_novelty: float = 0.8
    min_randomness: float = 0.9


class Finding(NamedTuple):
    """A matched text span. ``novelty`` scores the secret value, ``text[value_start:end]``."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float


def build_identifier_dictionary(
    docs: DataFrame, n_words: int = 4096, text_col: str = "text"
) -> bytes:
    """Build a zstandard dictionary from the ``n_words`` most frequent words in the corpus.

    Identifiers are split on punctuation and ties are broken alphabetically. Empty input returns
    an empty dictionary.
    """

    def count_words(texts: pa.Array) -> tuple:
        words = split_words(translate_bytes(texts, LETTERS), lower=True)
        lengths = byte_lengths(words.vocabulary)
        is_alpha = pc.ascii_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        is_valid = is_alpha & (lengths >= SHORTEST_WORD) & (lengths <= LONGEST_WORD)
        return words.vocabulary.filter(is_valid), words.per_word()[is_valid]

    texts = docs.select(text_bytes(text_col).alias("data"))
    counts = map_chunks(texts, count_words, "word string, n long").groupBy("word")
    top_words = (
        counts.agg(F.sum("n").alias("n")).orderBy(desc("n"), "word").limit(n_words)
    )
    # Put the most frequent words last, where dictionary matches are cheapest to encode.
    return "_".join(row.word for row in reversed(top_words.collect())).encode()


def scan_secrets(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule(), text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array column with each text's ``Finding`` values, sorted by start offset.

    Offsets are in code points and end-exclusive. Matches of one kind are leftmost and
    non-overlapping, but different kinds may overlap; ties follow the order of ``PATTERNS``. An
    assignment's span includes its name and value. A ``novel`` string is reported unless it is
    already fully covered by other matches.

    Each row is scanned independently and in full. Null and empty texts have no findings. Other
    columns pass through, unless named ``secrets``.
    """
    finding_type = (
        "struct<kind: string, start: int, end: int, value_start: int, novelty: double>"
    )
    schema = f"secrets array<{finding_type}>"
    return with_batch_columns(
        docs, [text_bytes(text_col)], lambda texts: [_scan(texts, rule)], schema
    )


def redact_secrets(
    docs: DataFrame,
    rule: NoveltyRule = NoveltyRule(),
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``mask``.

    All rows and columns are preserved. Only the value of an assignment is masked. Texts without
    findings, including nulls, are unchanged.
    """
    masked_col = temp_column_name("masked")
    redact = partial(_redact, rule=rule, mask=mask)
    redacted = with_batch_columns(
        docs, [text_bytes(text_col)], redact, f"{masked_col} string"
    )
    return redacted.withColumn(text_col, coalesce(masked_col, text_col)).drop(
        masked_col
    )


class NoveltyScorer:
    """Scores strings by their compressed size in context, using an optional dictionary."""

    def __init__(self, dictionary: bytes):
        # Use optimal parsing with 3-byte matches, because identifiers consist of short words.
        params = zstandard.ZstdCompressionParameters.from_level(
            16, source_size=4 * CONTEXT_LENGTH, dict_size=len(dictionary), min_match=3
        )
        zstd_dict = None
        if dictionary:
            zstd_dict = zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed bytes per character of ``text[start:end]``.

        Other occurrences of the value are removed from the context so they cannot lower its score.
        """
        return self._cost(text, start, end, [text[start:end]])

    def random_novelty(self, text: str, start: int, end: int) -> float:
        """Return the mean novelty of random strings with the same alphabet, format and context."""
        candidate, alphabet, rng = text[start:end], "", random.Random(0)
        for family in ALPHABETS:
            if used_chars := set(candidate).intersection(family[-1]):
                alphabet += next(
                    charset for charset in family if used_chars.issubset(charset)
                )
        samples = [
            "".join(
                rng.choice(alphabet) if char in alphabet else char for char in candidate
            )
            for _ in range(N_RANDOM)
        ]
        return self._cost(text, start, end, samples)

    def _cost(self, text: str, start: int, end: int, values: list[str]) -> float:
        candidate = text[start:end]
        window = CONTEXT_LENGTH + len(candidate)
        after = text[end : end + window].replace(candidate, "")[:CONTEXT_LENGTH]
        before = text[max(start - window, 0) : start].replace(candidate, "")[
            -CONTEXT_LENGTH:
        ]
        mean_size = sum(self._size(after + before + value) for value in values) / len(
            values
        )
        return (mean_size - self._size(after + before)) / len(candidate)

    def _size(self, text: str) -> int:
        frame = self._compressor.compress(text.encode())
        return len(frame) - zstandard.frame_header_size(frame)


def _scan(texts: pa.Array, rule: NoveltyRule) -> list[list[Finding]]:
    scorer = NoveltyScorer(rule.dictionary)
    prefilter_matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        _find_secrets(texts[i].as_py().decode(), rule, scorer) if matched else []
        for i, matched in enumerate(prefilter_matches)
    ]


def _find_secrets(text: str, rule: NoveltyRule, scorer: NoveltyScorer) -> list[Finding]:
    findings, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                novelty = scorer.novelty(text, *match.span(1))
                findings.append(Finding(kind, *match.span(), match.start(1), novelty))
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for start, end in _find_candidate_spans(text):
        if end - start >= rule.min_length and not all(covered[start:end]):
            novelty = scorer.novelty(text, start, end)
            if novelty >= rule.min_novelty or (
                novelty
                >= rule.min_randomness * scorer.random_novelty(text, start, end)
                > 0
            ):
                findings.append(Finding(NOVEL, start, end, start, novelty))
                covered[start:end] = b"\1" * (end - start)
    return sorted(findings, key=lambda finding: finding.start)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate spans in sensitive regions. Wrapped base64 is yielded whole, then by line."""
    wrapped_end = 0
    for start, end in _find_sensitive_regions(text):
        for match in _CANDIDATE.finditer(text, start, end):
            if match.start() >= wrapped_end and (
                wrapped := _WRAPPED_BASE64.match(text, match.start())
            ):
                wrapped_end = wrapped.end()
                yield wrapped.span()
            if not re.fullmatch(SENSITIVE_WORDS, value := match[0].rstrip(".")):
                yield match.start(), match.start() + len(value)


def _find_sensitive_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of lines with a sensitive keyword and of their continuation lines.

    The identifier containing the keyword is excluded. A region continues through more deeply
    indented lines and list items, to the end of any open bracket, multiline string, heredoc or PEM
    block, and across a line break at a sensitive identifier or an operator.
    """
    indent = None
    depth = 0
    closing_delimiter = ""
    is_incomplete = False
    for line in _LINE.finditer(text):
        line_indent = len(line[1])
        content = line[2].rstrip()
        start = line.start(2)
        end = line.start(2) + len(content)
        keywords = list(_SENSITIVE.finditer(text, start, end))
        is_continuation = (
            depth
            or closing_delimiter
            or is_incomplete
            or content.startswith(("- ", *":=+{["))
        )
        if indent is not None and (is_continuation or line_indent > indent):
            indent = min(indent, line_indent) if keywords else indent
            yield start, end
        elif keywords:
            indent, name = line_indent, keywords[0]
            tokens = _CANDIDATE.finditer(text, start, name.end())
            yield start, next(
                (t.start() for t in tokens if t.end() > name.start()), name.start()
            )
            yield name.end(), end
        else:
            indent = None
            continue
        depth = max(
            0, depth + sum(map(content.count, "([{")) - sum(map(content.count, ")]}"))
        )
        closing_delimiter = _expected_closing_delimiter(content, closing_delimiter)
        ends_with_name = bool(keywords) and not text[keywords[-1].end() : end].strip(
            "\"']"
        )
        is_incomplete = ends_with_name or content.endswith((*":=+|>\\", "|-", ">-"))


def _expected_closing_delimiter(line: str, delimiter: str) -> str:
    """Return the closing delimiter of the block still open after ``line``, or "" if there is none.

    ``delimiter`` is the closing delimiter expected at the start of the line.
    """
    position = 0
    while (close_index := line.find(delimiter, position)) >= 0:
        opening = _BLOCK_DELIMITER.search(line, close_index + len(delimiter))
        if not opening:
            return ""
        delimiter = opening[1] or opening[0].replace("BEGIN", "END")
        position = opening.end()
    return delimiter


def _redact(texts: pa.Array, rule: NoveltyRule, mask: str) -> tuple:
    def apply_mask(text: str, findings: list[Finding]) -> str:
        parts, position = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in findings
        ):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    scanned = zip(texts, _scan(texts, rule))
    return (
        [
            apply_mask(text.as_py().decode(), findings) if findings else None
            for text, findings in scanned
        ],
    )
