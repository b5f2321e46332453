"""Exact sets over a small integer range, stored as bitsets in a few ``bigint`` columns.

Days, date stamps and months have small fixed ranges. Bitsets give them a fixed-size aggregation
buffer, which Spark can use in map-side partial aggregation, codegen and streaming state.
"""

from dataclasses import dataclass

_WORD_BITS = 64


@dataclass(frozen=True)
class IntegerBitset:
    """A set of integers from ``low`` to ``high``, stored in columns prefixed with ``name``."""

    name: str
    low: int
    high: int

    @property
    def _words(self) -> dict[str, int]:
        """Mapping from each word's column name to the value its lowest bit represents."""
        starts = range(self.low, self.high + 1, _WORD_BITS)
        return {f"{self.name}_{index}": start for index, start in enumerate(starts)}

    def collect(self, value: str, where: str = "true") -> dict[str, str]:
        """Return aggregate expressions that collect ``value`` from rows matching ``where``."""
        return {
            word: f"bit_or(IF({where} AND {value} >= {start} AND {value} < {start + _WORD_BITS}, "
            f"shiftleft(1L, {value} - {start}), 0L))"
            for word, start in self._words.items()
        }

    def size(self) -> str:
        """Return SQL for the set's cardinality."""
        return f"CAST({' + '.join(f'bit_count({word})' for word in self._words)} AS BIGINT)"

    def steps(self) -> str:
        """Return SQL for the gaps between consecutive members, as an ascending array."""
        bit_strings = ", ".join(
            f"repeat('0', {_WORD_BITS} - octet_length(bin({word}))), bin({word})"
            for word in reversed(self._words)
        )
        # In the bit string, each gap is the number of 0s between two 1s, plus one.
        zero_runs = f"slice(split(concat({bit_strings}), '1'), 2, CAST({self.size()} - 1 AS INT))"
        gaps = f"transform({zero_runs}, run -> octet_length(run) + 1)"
        return f"IF({self.size()} < 2, array(), sort_array({gaps}))"
