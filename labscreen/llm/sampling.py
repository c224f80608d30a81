"""Random sampling as column expressions. All draws are seeded, so task retries are reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from labscreen.llm.frames import let, make_struct

_SHUFFLE_ROUNDS = 64


def uniform(*seeds: Column) -> Column:
    """Sample a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from ``total`` items without replacement.

    Uses weighted reservoir sampling in one pass over the likely outcomes, deriving each weight from
    the previous one. The probability outside that range is below the precision of a uniform draw.
    """
    success_rate, draw_fraction = (
        coalesce(try_divide(n, total), lit(0.0)) for n in (successes, draws)
    )
    mean = draws * success_rate
    half_width = 9 * sqrt(mean * (1 - success_rate) * (1 - draw_fraction)) + 16
    lower_bound = greatest(lit(0), draws + successes - total, floor(mean - half_width))
    upper_bound = least(successes, draws, ceil(mean + half_width))

    def update_reservoir(acc: Column, x: Column) -> Column:
        cumulative_weight = acc["seen"] + acc["weight"]
        choice = when(
            uniform(seed, x) * cumulative_weight < acc["weight"], x
        ).otherwise(acc["choice"])
        pmf_ratio = (
            (successes - x)
            / (x + 1)
            * (draws - x)
            / (total - successes - draws + x + 1)
        )
        return make_struct(
            weight=acc["weight"] * pmf_ratio, seen=cumulative_weight, choice=choice
        )

    initial = make_struct(weight=lit(1.0), seen=lit(0.0), choice=lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial, update_reservoir)[
        "choice"
    ]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` draws from ``counts`` without replacement."""

    def sample_category(acc: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, F.size(acc["taken"]))
        return let(
            hypergeometric(count, acc["total"], acc["draws"], category_seed),
            lambda n: make_struct(
                taken=array_append(acc["taken"], n),
                total=acc["total"] - count,
                draws=acc["draws"] - n,
            ),
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    initial = make_struct(
        taken=array().cast("array<long>"), total=total, draws=draws.cast("long")
    )
    return aggregate(counts, initial, sample_category)["taken"]


def permute_rank(rank: Column, size: Column, seed: Column) -> Column:
    """Map ``rank`` through a random permutation of [0, size) without a lookup table or a sort.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_no), size) - position, size)
        should_swap = xxhash64(seed, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), rank, swap_or_not)
