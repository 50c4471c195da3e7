"""Token counts of whole documents, attributed to their fields or sections by character offsets.

Encoding sections separately gives incorrect counts because tokens merge across section
boundaries. Instead, each document is encoded once and its token spans are joined with its section
spans, so the section counts always reconcile with the document's actual token count.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from finmart.llm.arrays import list_column, lengths_to_offsets, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ATTRIBUTION_RULES = ("largest_overlap", "first", "last")


def line_sections(text: Column | str) -> Column:
    """Return one section per line, newline included: ``heading`` first, ``body`` for the rest."""
    lines = regexp_extract_all(text, lit(r"[^\n]*\n|[^\n]+"), 0)
    return transform(
        lines,
        lambda line, index: _section_struct(
            when(index == 0, "heading").otherwise("body"), F.length(line)
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate ``fields`` and return the text and its sections, one per field.

    Each separator counts toward the preceding field. Null fields are treated as empty.
    """
    parts = [
        concat_ws("", field, lit(separator if position < len(fields) else ""))
        for position, field in enumerate(fields, 1)
    ]
    sections = [
        _section_struct(lit(field), F.length(part))
        for field, part in zip(fields, parts)
    ]
    return concat(*parts), array(*sections)


def _section_struct(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    *,
    text: Column | str = "text",
    rule: str = "largest_overlap",
    vocabulary: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_unattributed`` and ``sections`` counts for each row.

    ``sections`` is an array of contiguous ``(name, length)`` structs starting at the beginning of
    the text, with lengths in code points. Each is returned as ``(name, start, end, n_tokens,
    n_crossing)``, where ``n_crossing`` counts its tokens that also overlap another section.
    ``rule`` assigns such a token to the ``first`` or ``last`` section it overlaps, or to the one
    with the ``largest_overlap`` in characters (the earliest on ties). Tokens after the last
    section are unattributed. ``vocabulary`` is a token rank file, read from ``TOKENIZER_DIR`` by
    default; it is broadcast, so executors don't need a local copy.

    Null and empty texts have no tokens, null or negative lengths count as 0, and a null
    ``sections`` array is treated as empty. Special-token strings are encoded as ordinary text.
    Duplicate rows and null ids are processed normally; other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    ranks = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf(
        "total long, borders array<long>, owned array<long>, crossing array<long>"
    )
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = OffsetTokenizer(ranks.value, pattern)
        for texts, lengths in batches:
            yield _count_batch_tokens(tokenizer, texts, lengths, rule)

    def build_section_stats(part: Column, index: Column) -> Column:
        return struct(
            part["name"].alias("name"),
            get("found.borders", index).alias("start"),
            get("found.borders", index + 1).alias("end"),
            get("found.owned", index).alias("n_tokens"),
            get("found.crossing", index).alias("n_crossing"),
        )

    inputs = docs.select(
        "doc_id",
        make_valid_utf8(text).alias("text"),
        coalesce(sections, array()).alias("parts"),
    )
    lengths = transform(
        "parts", lambda part: greatest(part["length"].cast("long"), lit(0))
    )
    unattributed = aggregate(
        "found.owned", "found.total", lambda acc, count: acc - count
    )
    return inputs.select(
        "doc_id", "parts", count_tokens("text", lengths).alias("found")
    ).select(
        "doc_id",
        col("found.total").alias("n_tokens"),
        unattributed.alias("n_unattributed"),
        transform("parts", build_section_stats).alias("sections"),
    )


class OffsetTokenizer:
    """A byte-level BPE tokenizer that maps each token to its character offsets."""

    def __init__(self, rank_file: bytes, pattern: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._ranks = ranks
        self._encoding = self._encoding_with(pattern)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids."""
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on a million consecutive spaces.
            no_split_encoding = self._encoding_with(r"(?s).+")
            pieces = (match[0] for match in regex.finditer(self._pattern, text))
            return np.concatenate(
                [no_split_encoding.encode_to_numpy(piece) for piece in pieces]
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) character offsets.

        A multi-byte character split across tokens is included in each of their spans.
        """
        byte_offsets = lengths_to_offsets(self._token_bytes[self.encode(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_positions = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            char_positions[byte_offsets[:-1]] - 1,
            char_positions[byte_offsets[1:] - 1],
        )


def _count_batch_tokens(
    tokenizer: OffsetTokenizer, texts: pa.Array, lengths: pa.Array, rule: str
) -> pa.StructArray:
    totals = []
    offsets = []
    attributed = []
    crossing = []
    for text, section_lengths in zip(texts, lengths):
        starts, ends = tokenizer.spans(text.as_py() or "")
        totals.append(len(starts))
        offsets.append(lengths_to_offsets(section_lengths.values.to_numpy()))
        assignments, is_crossing = _assign_tokens_to_sections(
            starts, ends, offsets[-1], rule
        )
        attributed.append(np.bincount(assignments, minlength=len(section_lengths)))
        crossing.append(
            np.bincount(assignments[is_crossing], minlength=len(section_lengths))
        )
    columns = [
        pa.array(totals, pa.int64()),
        *map(list_column, (offsets, attributed, crossing)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["total", "borders", "owned", "crossing"]
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens with sections.

    Return each covered token's assigned section and whether it crosses a section boundary.
    """
    n_covered = np.searchsorted(starts, boundaries[-1])
    starts = starts[:n_covered]
    ends = np.minimum(ends[:n_covered], boundaries[-1])
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends, "left") - 1
    is_crossing = first != last
    assignments = last if rule == "last" else first
    if rule == "largest_overlap" and is_crossing.any():
        sections_per_token = (last - first + 1)[is_crossing]
        token = np.repeat(np.flatnonzero(is_crossing), sections_per_token)
        section = concat_ranges(first[is_crossing], sections_per_token)
        overlap_start = np.maximum(starts[token], boundaries[section])
        overlap = np.minimum(ends[token], boundaries[section + 1]) - overlap_start
        order = np.lexsort((section, -overlap, token))
        assignments[is_crossing] = section[
            order[lengths_to_offsets(sections_per_token)[:-1]]
        ]
    return assignments, is_crossing
