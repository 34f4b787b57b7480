"""Decision trees of Spark ML as rules over named columns."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule is a conjunction of (column, is it above the limit, limit).
Rule = frozenset[tuple[str, bool, float]]


def paths(tree: str, names: list[str]) -> list[tuple[Rule, float | None]]:
    """The paths from the root of a tree to each node below it, from the tree's printed form.

    Each comes with the label predicted there, or None at an inner node.  Of several limits
    on one side of a column the tightest stays.
    """
    found: list[tuple[Rule, float | None]] = []
    path: list[tuple[int, str, bool, float]] = []
    for line in tree.splitlines():
        depth = len(line) - len(line.lstrip())
        if step := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            path = [x for x in path if x[0] < depth]
            path.append((depth, names[int(step[1])], step[2] == ">", float(step[3])))
            limits: dict[tuple[str, bool], float] = {}
            for _, name, above, limit in path:
                tightest = max if above else min
                limits[name, above] = tightest(limit, limits.get((name, above), limit))
            found.append((frozenset((name, above, limit) for (name, above), limit in limits.items()), None))
        elif (leaf := re.match(r"\s*Predict: (\S+)", line)) and found:
            found[-1] = found[-1][0], float(leaf[1])
    return found


def condition(rule: Rule, column=F.col) -> Column:
    """A rule as a Boolean column; ``column`` turns a name into a column."""
    tests = [column(name) > limit if above else column(name) <= limit for name, above, limit in sorted(rule)]
    return reduce(lambda a, b: a & b, tests, F.lit(True))
