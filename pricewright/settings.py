"""Configuration for a pricing run."""

from dataclasses import dataclass, field, fields


def _setting_field(default, description: str, *stages: str):
    return field(default=default, metadata={"meaning": description, "stages": stages})


@dataclass(frozen=True)
class Settings:
    """Business rules and model settings shared by all jobs; override them with ``dataclasses.replace``."""

    min_price: float = _setting_field(
        0.01, "lowest unit price of a usable line", "prepare"
    )
    min_qty: int = _setting_field(1, "lowest quantity of a usable line", "prepare")
    top_countries: int = _setting_field(
        5, "countries that form a market of their own", "prepare"
    )
    min_obs: int = _setting_field(
        60, "panel rows that a product needs to be modelled", "prepare"
    )

    cost_ratio: float = _setting_field(
        0.6, "assumed unit cost as a share of the median price", "recommend", "evaluate"
    )
    grid_steps: int = _setting_field(
        25, "candidate prices per product and market", "recommend"
    )
    price_lower_mult: float = _setting_field(
        0.8, "lowest candidate as a multiple of the lowest price charged", "recommend"
    )
    price_upper_mult: float = _setting_field(
        1.2, "highest candidate as a multiple of the highest price charged", "recommend"
    )

    holdout_weeks: int = _setting_field(
        8,
        "final weeks kept out of training and used for backtests",
        "train",
        "evaluate",
    )
    seed: int = _setting_field(42, "seed of every random choice", "train")

    max_depth: int = _setting_field(6, "depth of each boosted tree", "train")
    learning_rate: float = _setting_field(0.06, "step size of boosting", "train")
    boosting_rounds: int = _setting_field(50, "number of boosted trees", "train")
    max_bins: int = _setting_field(
        255, "bins per feature when looking for splits", "train"
    )
    min_leaf_rows: int = _setting_field(20, "training rows that a leaf needs", "train")

    state_buckets: int = _setting_field(
        32,
        "groups of products in the tables of streams and updates; fixed once they exist",
    )

    def __post_init__(self) -> None:
        grid_fields = ("grid_steps", "price_lower_mult", "price_upper_mult")
        for name in (*grid_fields, "learning_rate", "boosting_rounds", "state_buckets"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")
        for name in ("top_countries", "min_obs", "cost_ratio", "holdout_weeks"):
            if not getattr(self, name) >= 0:
                raise ValueError(
                    f"{name} must be zero or more, not {getattr(self, name)}"
                )

    def of_stage(self, stage: str) -> dict:
        """Return the settings that the given pipeline stage uses directly."""
        return {
            setting.name: getattr(self, setting.name)
            for setting in fields(self)
            if stage in setting.metadata["stages"]
        }

    @property
    def holdout_days(self) -> int:
        return 7 * self.holdout_weeks


DEFAULTS = Settings()
