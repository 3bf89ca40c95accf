"""Slow, plain versions of grouping for comparison."""


class Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def link(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)

    def smallest(self, ids: list) -> list:
        """The smallest id of each position's group."""
        best: dict[int, int] = {}
        for i, x in enumerate(ids):
            best[self.root(i)] = min(x, best.get(self.root(i), x))
        return [best[self.root(i)] for i in range(len(ids))]


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0
