"""Long texts in stretches, so that what is made of their words stays small."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a stretch, but for a last word that goes on.
STRETCH = 1 << 20


def stretches(raw: bytes, between: re.Pattern[bytes], size: int = STRETCH) -> Iterator[bytes]:
    """``raw`` cut after a byte that ``between`` matches, each time ``size`` bytes are passed."""
    start = 0
    while start + size < len(raw) and (m := between.search(raw, start + size)):
        yield raw[start : m.end()]
        start = m.end()
    yield raw[start:] if start else raw
