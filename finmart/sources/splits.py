"""Read the CSV records that start within one split of a file.

A line belongs to the split whose byte range contains its first byte. Each line either starts a
record or continues a quoted field, so a split can be summarized for both cases independently of
the preceding splits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from finmart.sources.storage import Storage

# All quantifiers are possessive, so matching takes linear time and no backtracking stack.
INSIDE_QUOTES_PATTERN = r'(?:[^"]++|"")*+'


class SplitReader:
    """Reads byte ranges of one CSV extract. An opening quote is recognized only at the start of a
    field, and an unterminated quoted field extends to the end of the file.
    """

    def __init__(self, storage: Storage, file: Mapping) -> None:
        self._storage = storage
        self._path = file["path"]
        self._encoding = file["text_encoding"]
        separator = re.escape(file["field_separator"])
        field = rf'(?:"{INSIDE_QUOTES_PATTERN}"|(?!"))[^{separator}]*+'
        self._whole_record = re.compile(rf"{field}(?:{separator}{field})*+").fullmatch

    def summarize(self, start: int, end: int) -> dict[str, list]:
        """Return a split's record count (``records``) and final quote state (``ends_quoted``).
        Each is a pair: the result if the split starts outside quotes, then if it starts inside.
        """
        quote_states, record_counts = [False, start > 0], [0, 0]
        for offset, line in self._lines(start):
            if offset >= end:
                break
            for case in (0, 1):
                record_counts[case] += not quote_states[case] and line not in (
                    "",
                    "\n",
                    "\r\n",
                )
            if '"' in line:
                transitions = {
                    state: self._ends_quoted(line, state) for state in set(quote_states)
                }
                quote_states = [transitions[state] for state in quote_states]
        return {"records": record_counts, "ends_quoted": quote_states}

    def records(self, start: int, end: int, in_quotes: bool = False) -> Iterator[str]:
        """Yield the non-empty records that start in a split. The last may extend past ``end``."""
        in_previous_record, buffer = in_quotes, []
        for offset, line in self._lines(start):
            if offset >= end and not buffer:
                return
            in_quotes = self._ends_quoted(line, in_quotes)
            if in_previous_record:
                in_previous_record = in_quotes
            elif in_quotes:
                buffer.append(line)
            else:
                line_ending = "\r\n" if line.endswith("\r\n") else "\n"
                if record := "".join([*buffer, line.removesuffix(line_ending)]):
                    yield record
                buffer = []
        if buffer:
            yield "".join(buffer)

    def _ends_quoted(self, line: str, in_quotes: bool) -> bool:
        return (
            not self._whole_record(f'"{line}' if in_quotes else line)
            if '"' in line
            else in_quotes
        )

    def _lines(self, start: int) -> Iterator[tuple[int, str]]:
        with self._storage.open(self._path) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            offset = file.tell()
            for raw_line in file:
                line = raw_line.decode(self._encoding)
                yield offset, (
                    line if offset else line.removeprefix("\N{BYTE ORDER MARK}")
                )
                offset += len(raw_line)
