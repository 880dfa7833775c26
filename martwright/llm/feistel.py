"""A keyed permutation of tuples of bounded integers, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.expressions import let

ROUNDS = 10


def permute(
    numbers: Column, sizes: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Map a bigint array with `0 <= numbers[i] < sizes[i]` to another array in the same domain.

    Uses a mixed-radix Feistel network whose halves are the even and odd indices. Each round adds
    offsets to one half, modulo `sizes`, derived from the SHA-256 of the key and the other half.
    Subtraction undoes a round, so the mapping is a bijection and `inverse=True` reverses it.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        digest = F.sha2(
            F.to_json(
                F.struct(
                    key.alias("key"),
                    *_round_state_columns(round_num, sizes, fixed_half),
                )
            ),
            256,
        )

        def shift_element(seed: Column, value: Column, index: Column) -> Column:
            offset_hex = F.substring(
                F.sha2(F.concat(seed, index.cast("string")), 256), 1, 15
            )
            offset = F.conv(offset_hex, 16, 10).cast("bigint")
            shifted = F.pmod(
                value - offset if inverse else value + offset, sizes[index]
            )
            return F.when((index + round_num) % 2 == 0, shifted).otherwise(value)

        return let(
            digest,
            lambda seed: F.transform(
                state, lambda v, index: shift_element(seed, v, index)
            ),
        )

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(F.reverse(rounds) if inverse else rounds, numbers, apply_round)


def _round_state_columns(
    round_num: Column, sizes: Column, fixed_half: Column
) -> list[Column]:
    return [round_num.alias("round"), sizes.alias("sizes"), fixed_half.alias("half")]
