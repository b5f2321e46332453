"""Configuration switches for a pipeline run."""

from collections.abc import Mapping
from dataclasses import dataclass, fields

SEED = 42

IMBALANCE_STRATEGIES = ("none", "scale_pos_weight", "random_undersample", "smote")
TUNING_METHODS = ("RandomizedSearch", "GridSearch")

# Run tag prefixes, in order, mapped to the switches they encode.
TAG_PARTS = {
    "ObsP": "process_observation_period",
    "Filt": "filter_short_observation_users",
    "Imb": "imbalance_strategy",
    "Var": "apply_variance_threshold",
    "KB": "apply_k_best",
    "RFE": "apply_rfe",
    "Tune": "do_hyperparam_tuning",
    "PostCV": "do_post_cv_feature_selection",
}
TAG_STRATEGY_PREFIX_LENGTH = 3

# Switches that take effect only after the model inputs have been prepared.
_MODEL_SWITCHES = (
    "apply_rfe",
    "do_post_cv_feature_selection",
    "do_hyperparam_tuning",
    "imbalance_strategy",
    "tuning_method",
)


def _format_tag(switches: Mapping[str, object]) -> str:
    values = {prefix: switches[switch] for prefix, switch in TAG_PARTS.items()}
    return "_".join(
        f"{prefix}{value[:TAG_STRATEGY_PREFIX_LENGTH] if isinstance(value, str) else int(value)}"
        for prefix, value in values.items()
    )


@dataclass(frozen=True)
class Switches:
    """Options that control which stages run. Field names match the experiment archive columns."""

    add_time_window_features: bool = True
    add_complex_conversion_rates: bool = True
    add_buy_interval_features: bool = True
    add_entropy_features: bool = True
    process_observation_period: bool = True
    filter_short_observation_users: bool = True
    apply_feature_binning: bool = True
    apply_log_transform: bool = True
    apply_variance_threshold: bool = True
    apply_k_best: bool = True
    apply_rfe: bool = False
    do_post_cv_feature_selection: bool = True
    do_hyperparam_tuning: bool = False
    imbalance_strategy: str = "scale_pos_weight"
    tuning_method: str = "RandomizedSearch"

    def __post_init__(self) -> None:
        if self.imbalance_strategy not in IMBALANCE_STRATEGIES:
            raise ValueError(
                f"imbalance_strategy must be one of {IMBALANCE_STRATEGIES}."
            )
        if self.tuning_method not in TUNING_METHODS:
            raise ValueError(f"tuning_method must be one of {TUNING_METHODS}.")

    @staticmethod
    def from_archive(row: Mapping[str, object]) -> "Switches":
        """Build switches from an experiment archive row.

        Unknown imbalance strategies fall back to ``none``, and unknown tuning methods to
        ``GridSearch``.
        """
        values = {field.name: row[field.name] for field in fields(Switches)}
        if values["imbalance_strategy"] not in IMBALANCE_STRATEGIES:
            values["imbalance_strategy"] = "none"
        if values["tuning_method"] not in TUNING_METHODS:
            values["tuning_method"] = "GridSearch"
        return ArchivedSwitches(**values, archived_tag=_format_tag(row))

    @property
    def preparation(self) -> "Switches":
        """A copy with default model switches. Runs with equal copies have the same model inputs."""
        names = (
            field.name
            for field in fields(Switches)
            if field.name not in _MODEL_SWITCHES
        )
        return Switches(**{name: getattr(self, name) for name in names})

    @property
    def tag(self) -> str:
        """A short name for the run, such as ``ObsP1_Filt1_Imbsca_Var1_KB1_RFE0_Tune0_PostCV1``."""
        return _format_tag(vars(self))


@dataclass(frozen=True, eq=False)
class ArchivedSwitches(Switches):
    """Switches that preserve an archived run's tag, even if its imbalance strategy is unsupported.

    Equality ignores the tag: an instance equals any ``Switches`` with the same switch values.
    """

    archived_tag: str = ""

    __hash__ = Switches.__hash__

    def __eq__(self, other: object) -> bool:
        if not isinstance(other, Switches):
            return NotImplemented
        return all(
            vars(self)[field.name] == vars(other)[field.name]
            for field in fields(Switches)
        )

    @property
    def tag(self) -> str:
        """The name under which the run was archived."""
        return self.archived_tag
