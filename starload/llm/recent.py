"""A cache of computed values that forgets what was not used lately."""

from __future__ import annotations

from collections.abc import Callable


class RecentValues(dict):
    """Values of ``compute(key)``, each computed on first use.

    When ``most`` keys are reached, they become the older generation, from which keys still in use return;
    the generation before that is forgotten. So up to twice as many keys are held.
    """

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute = compute
        self.most = most
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
