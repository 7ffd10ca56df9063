"""Monthly features, latest loan states and applicant rollups for point-of-sale and cash loans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.functions.scalar import difference, finite, flag, ratio, unbounded_ratio
from riskloom.operators import matrix
from riskloom.operators.aggregation import aggregate_by_spec, get_latest_state
from riskloom.operators.cleaning import (
    cap_infinities,
    finite_range,
    nullify_nans,
    nullify_non_finite,
    winsorize,
)
from riskloom.operators.columns import cast_columns, select_columns
from riskloom.operators.combining import union_by_name
from riskloom.operators.filters import get_high_variance_columns
from riskloom.operators.quantiles import compute_feature_frequencies
from riskloom.operators.rollup import to_candidates
from riskloom.operators.skew import SkewedGroups
from riskloom.operators.windows import group_sum, compute_windows_by_skew
from riskloom.plans.history import (
    ALL_ROWS_SCOPE,
    MONTH_ORDER,
    RollupState,
    roll_up_attributes,
)
from riskloom.runtime import materialize, run_tasks_concurrently
from riskloom.sources.schemas import (
    APPLICANT_ID,
    LABEL,
    LOAN_ID,
    ROW_ORDER,
    attribute_columns,
    numeric_attribute_columns,
    string_attribute_columns,
)

LOAN_KEYS = [APPLICANT_ID, LOAN_ID]
LATEST_STATES_SCOPE = "latest states"
OVERDUE_RATIOS = {"overdue_ratio": "sk_dpd", "overdue_def_ratio": "sk_dpd_def"}

# Applicant summary contents: the loan count column for each measure, and the monthly columns to aggregate.
SUMMARY_COUNTS = {
    "completed": "completed_count",
    "overdue": "overdue_count",
    "dpd": "dpd_flag_count",
    "dpd_def": "dpd_def_flag_count",
}
SUMMARY_COLUMNS = (
    "months_balance",
    "cnt_instalment",
    "cnt_instalment_future",
    "sk_dpd",
    "sk_dpd_def",
    "dpd",
    *OVERDUE_RATIOS,
)

# Only loan state columns with variance above this threshold are winsorized or compared by label.
MIN_VARIANCE = 0.1


def with_uncapped_features(pos: DataFrame) -> DataFrame:
    """Add repayment progress and overdue features to each monthly report. Ratios are null if the loan term is zero."""
    return nullify_non_finite(pos).withColumns(_monthly_feature_exprs(ratio))


def with_month_features(pos: DataFrame) -> DataFrame:
    """Like `with_uncapped_features`, but cap infinite ratios from a zero loan term to the column's finite range."""
    return cap_infinities(
        nullify_non_finite(pos).withColumns(_monthly_feature_exprs(unbounded_ratio)),
        list(OVERDUE_RATIOS),
    )


def loan_states(reports: DataFrame) -> DataFrame:
    """Return the latest non-null value of each attribute per loan. `reports` may be a streaming DataFrame."""
    return get_latest_state(
        nullify_non_finite(reports), LOAN_KEYS, attribute_columns(reports), MONTH_ORDER
    )


def build_latest_snapshot(reports: DataFrame) -> DataFrame:
    """Return the latest loan states with completed and overdue flags and their counts per applicant."""
    states = materialize(loan_states(reports))
    return union_by_name(
        _build_snapshot_parts(
            states, SkewedGroups.find(states, [APPLICANT_ID], [LOAN_ID])
        )
    )


def build_rollups(
    pos: DataFrame, rollup_state: RollupState | None = None
) -> dict[str, DataFrame]:
    """Build applicant rollups of all monthly reports (`pos`) and of the latest loan states (`pos_filter`).

    The scan that finds the latest states also computes per-loan partial aggregates for all table-level statistics.
    """
    rollup_state = rollup_state or RollupState()
    monthly_features = nullify_nans(
        nullify_non_finite(pos).withColumns(_monthly_feature_exprs(unbounded_ratio))
    )
    partial_aggs = {
        "_reports": F.count("*"),
        "_ranges": F.array(*map(finite_range, OVERDUE_RATIOS)),
        "_seen": F.array(
            *[F.collect_set(as_column(name)) for name in string_attribute_columns(pos)]
        ),
    }
    loans = materialize(
        get_latest_state(
            monthly_features,
            LOAN_KEYS,
            attribute_columns(monthly_features),
            MONTH_ORDER,
            also=partial_aggs,
        )
    )
    states = select_columns(loans, [*LOAN_KEYS, *attribute_columns(monthly_features)])
    report_skew, loan_skew, _ = run_tasks_concurrently(
        pos.sparkSession,
        lambda: SkewedGroups.from_sizes(loans, "_reports", [APPLICANT_ID], [ROW_ORDER]),
        lambda: rollup_state.study(
            states, [APPLICANT_ID], [LOAN_ID], scope=LATEST_STATES_SCOPE
        ),
        lambda: _update_rollup_state(
            loans, string_attribute_columns(pos), rollup_state
        ),
    )
    monthly_features, states = (
        cap_infinities(df, list(OVERDUE_RATIOS), rollup_state.values)
        for df in (monthly_features, states)
    )
    num_tasks = loan_skew.tasks(pos.sparkSession)
    return {
        "pos": roll_up_attributes(report_skew.gather(monthly_features), rollup_state),
        "pos_filter": roll_up_attributes(
            _build_snapshot_parts(states, loan_skew, num_tasks),
            rollup_state,
            LATEST_STATES_SCOPE,
            num_tasks,
        ),
    }


def build_candidate_features(
    pos: DataFrame, rollup_state: RollupState | None = None
) -> DataFrame:
    monthly, latest = (
        to_candidates(rollup, f"{scope}_")
        for scope, rollup in build_rollups(pos, rollup_state).items()
    )
    return matrix.join_features(monthly, [latest], APPLICANT_ID)


def count_loans(pos: DataFrame) -> DataFrame:
    """Count each applicant's `loans` and those whose latest state is `completed`, `overdue`, `dpd` or `dpd_def`."""
    conditions = _state_conditions() | {
        measure: F.col(f"{measure}_flag") == 1 for measure in ("dpd", "dpd_def")
    }
    count_exprs = [
        F.count_if(condition).alias(measure)
        for measure, condition in conditions.items()
    ]
    return (
        loan_states(with_uncapped_features(pos))
        .groupBy(APPLICANT_ID)
        .agg(F.count("*").alias("loans"), *count_exprs)
    )


def loan_count_distribution(pos: DataFrame) -> DataFrame:
    """Sum applicants' total loans by `measure` and `loan_count`, using the measures from `count_loans`.

    For delinquency measures, the lowest count (usually zero) is excluded because it would dominate the distribution.
    """
    counts = (
        count_loans(pos)
        .drop(APPLICANT_ID)
        .unpivot("loans", None, "measure", "loan_count")
    )
    totals = counts.groupBy("measure", "loan_count").agg(
        F.sum("loans").alias("n_loans")
    )
    totals_with_min = totals.withColumn(
        "lowest", F.min("loan_count").over(Window.partitionBy("measure"))
    )
    return totals_with_min.filter("measure = 'completed' OR loan_count > lowest").drop(
        "lowest"
    )


def applicant_summary(pos: DataFrame, labels: DataFrame) -> DataFrame:
    """Return loan counts and monthly report statistics per labelled applicant. Undefined statistics are set to 0."""
    monthly_features = cast_columns(
        with_uncapped_features(pos), dict.fromkeys(SUMMARY_COLUMNS, "double")
    )
    statistics = aggregate_by_spec(
        monthly_features,
        [APPLICANT_ID],
        dict.fromkeys(SUMMARY_COLUMNS, ["min", "max", "mean", "std"]),
    )
    counts = count_loans(pos).drop("loans").withColumnsRenamed(SUMMARY_COUNTS)
    return counts.join(statistics.fillna(0.0), APPLICANT_ID).join(
        labels, APPLICANT_ID, "left_semi"
    )


def get_labelled_states(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the latest loan states to their labels, dropping unlabelled applicants."""
    return loan_states(reports).join(labels, APPLICANT_ID)


def winsorize_states(states: DataFrame) -> DataFrame:
    """Clip high-variance numeric attributes to their 1% and 99% quantiles."""
    numeric_columns = numeric_attribute_columns(states)
    cast_states = cast_columns(states, dict.fromkeys(numeric_columns, "double"))
    return winsorize(
        cast_states, get_high_variance_columns(states, numeric_columns, MIN_VARIANCE)
    )


def frequencies_by_label(states: DataFrame) -> DataFrame:
    """Return value counts of high-variance numeric attributes, grouped by label."""
    high_variance_columns = get_high_variance_columns(
        states, numeric_attribute_columns(states), MIN_VARIANCE
    )
    return compute_feature_frequencies(
        matrix.pack_features(states, high_variance_columns, keep=[LABEL]), LABEL
    )


def _build_snapshot_parts(
    states: DataFrame, skewed_groups: SkewedGroups, num_tasks: int | None = None
) -> list[DataFrame]:
    flags = {
        f"{measure}_flag": flag(condition)
        for measure, condition in _state_conditions().items()
    }
    counts = {
        f"{measure}_count": group_sum(f"{measure}_flag")
        for measure in _state_conditions()
    }
    return compute_windows_by_skew(
        states.withColumns(flags), skewed_groups, counts, num_tasks
    )


def _update_rollup_state(
    loans: DataFrame, categorical_columns: list[str], rollup_state: RollupState
) -> None:
    """Merge per-loan partial aggregates into table-level categories and ratio ranges, unless already stored."""
    if ALL_ROWS_SCOPE in rollup_state.categories:
        return
    distinct_values = (
        loans.select(F.posexplode("_seen"))
        .select("pos", F.explode("col"))
        .distinct()
        .collect()
    )
    rollup_state.categories[ALL_ROWS_SCOPE] = {
        name: sorted(value for position, value in distinct_values if position == index)
        for index, name in enumerate(categorical_columns)
    }
    loan_ranges = (F.col("_ranges")[index] for index in range(len(OVERDUE_RATIOS)))
    global_ranges = loans.agg(
        *[F.array(F.min(bounds[0]), F.max(bounds[1])) for bounds in loan_ranges]
    ).first()
    rollup_state.values.update(zip(OVERDUE_RATIOS, global_ranges))


def _monthly_feature_exprs(divide: Callable[[str, str], Column]) -> dict[str, Column]:
    return {
        "cnt_instalment_diff": finite(
            difference("cnt_instalment", "cnt_instalment_future")
        ),
        "dpd": difference("sk_dpd", "sk_dpd_def"),
        "dpd_flag": flag(F.col("sk_dpd") > 0),
        "dpd_def_flag": flag(F.col("sk_dpd_def") > 0),
        **{
            name: divide(days_overdue, "cnt_instalment")
            for name, days_overdue in OVERDUE_RATIOS.items()
        },
    }


def _state_conditions() -> dict[str, Column]:
    return {
        "completed": F.col("name_contract_status") == "Completed",
        "overdue": (F.col("sk_dpd_def") > 0) & (F.col("cnt_instalment_future") > 0),
    }
