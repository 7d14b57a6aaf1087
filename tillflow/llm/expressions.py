"""Column helpers shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(value: Column, share: float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all rows, by a hash of ``value``.

    The hash has 64 bits, so the sample keeps its size however small a share it is.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(value) < F.lit(int(share * 2.0**64) - 2**63)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it.

    A value named inside a lambda would else be computed again for each element, as soon as
    the optimizer merges the projection that held it into the one with the lambda.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
