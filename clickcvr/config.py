"""Settings of the click log and the preset of the scoring job.

Everything that is a property of one particular log (its clock, its first day,
the day roles, thresholds chosen by inspecting it) lives here and is passed to
operators explicitly, so the operators stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column names of the typed click log, in the order of the labelled table.
ID_COLUMNS = ("instance_id", "item_id", "user_id", "context_id", "shop_id")

CLICK_COLUMNS = (
    "instance_id",
    "item_id",
    "item_category_list",
    "item_property_list",
    "item_brand_id",
    "item_city_id",
    "item_price_level",
    "item_sales_level",
    "item_collected_level",
    "item_pv_level",
    "user_id",
    "user_gender_id",
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_id",
    "context_timestamp",
    "context_page_id",
    "predict_category_property",
    "shop_id",
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_star_level",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
)

LABEL = "is_trade"
ROW_SEQ = "row_seq"
SPLIT = "split"

TEXT_COLUMNS = (
    "item_category_list",
    "item_property_list",
    "predict_category_property",
)

# Numeric columns that use -1 as the log's own "missing" code.
SENTINEL_COLUMNS = (
    "item_brand_id",
    "item_city_id",
    "item_sales_level",
    "user_gender_id",
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "shop_review_positive_rate",
    "shop_score_service",
    "shop_score_delivery",
    "shop_score_description",
)

# Low-cardinality level and code columns.
LEVEL_COLUMNS = (
    "item_price_level",
    "item_sales_level",
    "item_collected_level",
    "item_pv_level",
    "user_gender_id",
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_page_id",
    "shop_review_num_level",
    "shop_star_level",
)

# Columns the model sees as dense codes (string order rank) ...
ENCODED_FEATURES = (
    "item_id",
    "item_brand_id",
    "item_city_id",
    "user_id",
    "user_age_level",
    "user_occupation_id",
    "context_page_id",
    "shop_id",
    "effe_th",
    "category_1",
    "category_2",
    "property_0",
    "property_1",
    "property_2",
    "predict_category_0",
)

# ... and as min-max scaled values.
SCALED_FEATURES = (
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_score_service",
    "shop_star_rate",
    "item_count",
    "item_sales_level",
    "item_pv_level",
    "len_item_category",
    "len_item_property",
    "len_predict_category_property",
    "collected_level_count",
    "item_price_rate",
    "user_count",
    "user_star_level_",
    "user_shop_count",
    "user_shop_count_count",
    "gender_trade_rate",
    "dow",
    "hour_count",
)

MODEL_FEATURES = ENCODED_FEATURES + SCALED_FEATURES


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings of the scoring model."""

    learning_rate: float = 0.01
    max_trees: int = 20000
    depth: int = 8
    max_leaves: int = 35
    # Shares of the columns and rows drawn for each tree.
    column_fraction: float = 0.8
    row_fraction: float = 0.9
    seed: int = 0
    patience: int = 150
    # Histogram bins per feature (256 at most), and the fewest rows a leaf may hold.
    max_bins: int = 64
    min_leaf_rows: int = 20
    # Trees are grown on about this many rows at most; a larger log is sampled.
    fit_rows: int = 1_000_000
    # Trees grown between two looks at the validation loss.
    trees_per_task: int = 50
    # Threads of the task that grows them.  Other cores are mostly idle meanwhile.
    threads: int = 2


@dataclass(frozen=True)
class LogConfig:
    """Clock, calendar and policy settings of one click log.

    ``tz`` is the log's local clock.  ``origin_date`` is day 0, so that
    ``day = local date - origin_date``.  ``train_days``, ``validation_days`` and
    ``test_days`` give the role of each day; other days are left out where
    roles are used.
    """

    tz: str = "+08:00"
    origin_date: str = "2026-06-08"
    train_days: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    validation_days: tuple[int, ...] = (7,)
    test_days: tuple[int, ...] = (8,)
    # Labelled days the per-day statistic maps are fitted on.
    map_days: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    # Which fitted day a row's day-keyed map lookup reads: "rotate" reads day
    # (day mod 7) + 1 (the preset), "previous" the latest fitted day before the row's.
    day_map: str = "rotate"
    # Rows the statistic maps are fitted on: "raw_labelled" (every labelled
    # row before cleaning, validation day included: the preset) or
    # "clean_train" (cleaned rows of the training days only, so no validation
    # label reaches a training feature).
    fit_on: str = "raw_labelled"
    # Scaler bounds per "role" (the preset: train, validation and test each
    # scaled on their own rows) or None for one scaler over all rows.
    scale_by: str | None = "role"
    # Treat the -1 code as NULL in numeric columns before building features
    # (map lookups then match NULL keys to the NULL group).
    sentinel_as_null: bool = False
    # What a user star code outside the bucket list gets: "error" or "null".
    on_unknown: str = "error"
    # Burst threshold per day; days not listed use ``burst_default``.
    burst_threshold: dict[int, int] = field(
        default_factory=lambda: {2: 2, 3: 2, 4: 2, 6: 2, 7: 2}
    )
    burst_default: int = 3
    # Price levels that never occur on the test day, dropped from labelled rows.
    price_outlier_levels: tuple[int, ...] = (16, 17)
    heavy_user_clicks: int = 14
    sentinel: int = -1
    trees: TreeSettings = field(default_factory=TreeSettings)

    @property
    def labelled_days(self) -> tuple[int, ...]:
        return self.train_days + self.validation_days

    @property
    def fitted_days(self) -> tuple[int, ...]:
        """Days that the per-day statistic maps have entries for."""
        if self.fit_on == "clean_train":
            return tuple(d for d in self.map_days if d in self.train_days)
        return self.map_days


PRESET = LogConfig()
