"""A table of distinct text chunks and their encoded ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class ChunkTable:
    """Encodes each distinct chunk once and joins the ids of a text by position.

    Ids are little-endian unsigned 32-bit integers.  At `limit` chunks a new table begins, and only
    the last full one is kept beside it, from which chunks that still occur move over.  This bounds
    a task's memory, keeps frequent chunks and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 300_000) -> None:
        self._encode = encode
        self._limit = limit
        self._ids: dict[str, bytes] = {}
        self._last: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its chunks in order."""
        if len(self._ids) > self._limit:
            self._ids, self._last = {}, self._ids
        known, last = self._ids, self._last
        new = set().union(*texts).difference(known)
        if last:
            known.update((chunk, last[chunk]) for chunk in new if chunk in last)
        missing = [chunk for chunk in new if chunk not in last]
        known.update(zip(missing, self._encode(missing), strict=True))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in texts]
