"""Segment profiles and their recommended marketing and retention actions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    size,
    when,
)

# Maps each profile column to the onboarding column whose mode it reports.
TOP_ANSWERS = {
    "top_country": "onboarding_country",
    "top_goal": "onboarding_goals_label",
    "top_learning_interest": "onboarding_learn_label",
}

# Persona labels and the inclusive paid-share thresholds for the first two.
COMMITTED = "Committed Career Accelerator"
EXPLORING = "Exploring Free Learner"
HYBRID = "Hybrid Progress Learner"
COMMITTED_FROM, EXPLORING_UP_TO = 0.8, 0.2


class SegmentActions(NamedTuple):
    """Recommended marketing and retention actions for a segment."""

    marketing_strategies: list[str]
    retention_ideas: list[str]


# Every action is based on one of this library's reports, so it can be targeted and its impact measured.
PERSONA_ACTIONS = {
    COMMITTED: SegmentActions(
        [
            "Exclude them from price promotions: at this paid share a discount mostly gives revenue away.",
            "Buy more traffic only while the funnel of their goal keeps its purchaser rate.",
            "Stop advertising any plan whose quarterly refund rate is rising.",
        ],
        [
            "Find double charges in the purchase fact and repay them before anyone has to ask.",
            "Have support contact payers whose watch time in the student rollup is still zero.",
            "Check accounts with implausible watch time for shared logins, and move them to team seats.",
        ],
    ),
    EXPLORING: SegmentActions(
        [
            "Cap the cost of a sign-up at this segment's paid share times the price of a plan.",
            "End campaigns after the week by which most first purchases have happened.",
            "Spend outreach only on the learners listed just below the model's threshold.",
        ],
        [
            "Treat the funnel's loss between registering and watching as a product fault, and test playback first.",
            "Review the courses that have many viewings but few seconds per viewing.",
            "Stop mailing a cohort once its retention curve has flattened near zero.",
        ],
    ),
    HYBRID: SegmentActions(
        [
            "Run pricing experiments here, where the outcome is most open, and keep an untreated control group.",
            "Build the message on the feature that leads the purchase model's Shapley summary.",
            "Judge a campaign by purchases net of refunds, a full quarter after it ends.",
        ],
        [
            "Find the month in which their cohorts lose most viewers, and interview people who left in it.",
            "Rework the practice exams that are started far more often than they are passed.",
            "Track the November intake on its own, so that its size does not hide a decline in other cohorts.",
        ],
    ),
}
# Maps each flag column to (profile column, substring to match, additional actions).
EXTRA_ACTIONS = {
    "goal_extra": (
        "top_goal",
        "data scientist",
        SegmentActions(
            [
                "Give this goal its own budget line, and compare its funnel with those of the other goals."
            ],
            [
                "Judge them by a year of retention, since this goal takes longer than any single course."
            ],
        ),
    ),
    "interest_extra": (
        "top_learning_interest",
        "business analysis",
        SegmentActions(
            ["Offer payment by invoice, in case an employer is the real buyer."],
            [
                "Read their weekend share of watch time before scheduling maintenance or support hours."
            ],
        ),
    ),
}


def build_segment_profiles(members_df: DataFrame, segment_col: str) -> DataFrame:
    """Compute each segment's size, paid share and most frequent answers (smallest value on ties) from raw rows.

    Answers are pre-aggregated before selecting the mode, so a segment's raw values are never collected in
    one task. Missing source columns produce null.
    """
    paid_sql = "user_paid" if "user_paid" in members_df.columns else "int(null)"
    stack_args = ", ".join(
        f"'{topic}', string({column if column in members_df.columns else 'null'})"
        for topic, column in TOP_ANSWERS.items()
    )
    answers_df = members_df.selectExpr(
        segment_col,
        f"{paid_sql} as paid",
        f"stack({len(TOP_ANSWERS)}, {stack_args}) as (topic, answer)",
    )
    counts_df = answers_df.groupBy(segment_col, "topic", "answer").agg(
        count("*").alias("rows"),
        F.sum("paid").alias("paying"),
        count("paid").alias("known"),
    )
    mode_exprs = (
        expr(
            f"min_by(answer, struct(-rows, answer)) filter (where topic = '{topic}' and answer is not null) as {topic}"
        )
        for topic in TOP_ANSWERS
    )
    return counts_df.groupBy(segment_col).agg(
        expr(f"sum(rows) div {len(TOP_ANSWERS)} as segment_size"),
        expr("try_divide(sum(paying), sum(known)) as paid_share"),
        *mode_exprs,
    )


def playbook(profiles_df: DataFrame) -> DataFrame:
    """Add each profile's persona, extra-action flags, and newline-separated marketing and retention actions."""
    share = col("paid_share")
    persona = (
        when(share >= COMMITTED_FROM, COMMITTED)
        .when(share <= EXPLORING_UP_TO, EXPLORING)
        .otherwise(HYBRID)
    )
    extra_flags = {
        flag: coalesce(lower(column).contains(phrase), lit(False))
        for flag, (column, phrase, _) in EXTRA_ACTIONS.items()
    }
    action_lists = {
        action_type: _build_action_list(action_type)
        for action_type in SegmentActions._fields
    }
    return profiles_df.withColumns({"persona": persona, **extra_flags}).withColumns(
        {
            "action_count": size(action_lists["marketing_strategies"]),
            **{
                action_type: array_join(actions, "\n")
                for action_type, actions in action_lists.items()
            },
        }
    )


def _build_action_list(action_type: str) -> Column:
    base_actions = (
        when(col("persona") == name, lit(getattr(actions, action_type)))
        for name, actions in PERSONA_ACTIONS.items()
    )
    extra_actions = (
        when(col(flag), lit(getattr(actions, action_type))).otherwise(array())
        for flag, (_, _, actions) in EXTRA_ACTIONS.items()
    )
    return concat(coalesce(*base_actions), *extra_actions)
