"""A bounded memo for values that texts need again and again."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

#: Longer keys are hardly ever met again.
LONGEST = 100

_kept: dict = {}


def kept(key: object, make: Callable):
    """What ``make`` returns, kept in this Python worker from task to task until another
    key is asked for: a worker that serves many stages only holds the latest one's."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class Memo(dict):
    """Computes missing values and keeps them in two generations of about ``most``
    bytes each: when the newer one is full it becomes the older one, from which
    entries still in use are taken over. Values are numbers, strings or bytes, as the
    size of a container leaves out what it holds."""

    def __init__(self, compute: Callable, most: int = 48 << 20):
        super().__init__()
        self.compute, self.most, self.older, self.held = compute, most, {}, 0

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) > LONGEST:
            return value
        if self.held >= self.most:
            self.older, self.held = dict(self), 0
            self.clear()
        self.held += getsizeof(key) + getsizeof(value) + 100
        self[key] = value
        return value
