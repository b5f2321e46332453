"""Convert an ``inputs`` array into an MLlib feature vector."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions.sql import array, double, alias_expressions
from comeback.operators.frames import melt

# Each code needs a histogram bin in every node, so categorical cardinality is capped.
MAX_CATEGORY_CODES = 4096


@dataclass(frozen=True)
class InputLayout:
    """The feature ``names`` in array order, the ``used`` subset, and the category ``codes``."""

    names: list[str]
    used: list[str]
    codes: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], categorical: Collection[str]
    ) -> "InputLayout":
        """Collect the distinct codes of each categorical feature from the training data.

        MLlib requires zero-based category indices, but raw codes can be arbitrary or negative. Each
        code gets its own index, and unseen codes map to index 0.
        """
        category_exprs = {
            name: f"inputs[{idx}]"
            for idx, name in enumerate(names)
            if name in categorical
        }
        codes = {name: [] for name in category_exprs}
        if category_exprs:
            melted_df = melt(
                df.selectExpr(*alias_expressions(category_exprs)), list(category_exprs)
            )
            for row in melted_df.distinct().take(
                len(category_exprs) * MAX_CATEGORY_CODES + 1
            ):
                codes[list(category_exprs)[row.feature_no]].append(row.value)
        if high_cardinality := [
            name for name, values in codes.items() if len(values) > MAX_CATEGORY_CODES
        ]:
            raise ValueError(
                f"{high_cardinality[0]} has over {MAX_CATEGORY_CODES} codes; it is no category."
            )
        return cls(
            list(names),
            list(names),
            {name: sorted(values) for name, values in codes.items()},
        )

    @property
    def categorical_places(self) -> list[int]:
        """The indices of the categorical features in the ``inputs`` array."""
        return [self.names.index(name) for name in self.codes]

    @property
    def most_categories(self) -> int:
        """The maximum category count among the used features, or 1 if none is categorical."""
        return 1 + max((len(self.codes.get(name, ())) for name in self.used), default=0)

    def using(self, inputs: Collection[str]) -> "InputLayout":
        """Return a layout restricted to the given features. The data does not need to change."""
        return replace(self, used=[name for name in self.used if name in inputs])

    def as_numbers(self) -> "InputLayout":
        """Return a layout that treats categorical features as numeric."""
        return replace(self, codes={})

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with metadata marking categorical features as nominal.

        The inputs are sliced as a single vector. One expression per feature would generate a
        method too large for the JVM to compile.
        """
        indices = []
        category_exprs = []
        attributes = {"numeric": [], "nominal": []}
        for index, name in enumerate(self.used):
            input_index = self.names.index(name)
            attribute = {"idx": index, "name": name}
            if codes := self.codes.get(name):
                indices.append(len(self.names) + len(category_exprs))
                category_exprs.append(
                    f"array_position({array(map(double, codes))}, inputs[{input_index}])"
                )
                attributes["nominal"].append({**attribute, "num_vals": len(codes) + 1})
            else:
                indices.append(input_index)
                attributes["numeric"].append(attribute)
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        metadata = {"ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(indices)}}
        named_inputs = f"slice(inputs, 1, {len(self.names)})"
        values = expr(
            f"concat({named_inputs}, CAST({array(category_exprs)} AS ARRAY<DOUBLE>))"
        )
        slicer = VectorSlicer(
            inputCol="unsliced", outputCol="features", indices=indices
        )
        sliced_df = slicer.transform(
            df.select("*", array_to_vector(values).alias("unsliced"))
        )
        return sliced_df.drop("unsliced").withMetadata("features", metadata)
