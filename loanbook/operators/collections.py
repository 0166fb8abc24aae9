"""Collections KPIs: contactability, promises, funnel, recoveries, agent and branch performance.

Inputs are conformed (one row per id, canonical categories). Rates are always
ratios of summed counts, never averages of rates, and every fact is reduced to
the output grain (or to agent grain) before it meets a dimension, so a busy
agent (the automatic dialer makes a tenth of all attempts) is reduced by
map-side partial aggregation instead of landing whole in one join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def _connected() -> Column:
    return F.coalesce(F.col("outcome") == "Connected", F.lit(False))


def _ptp() -> Column:
    return F.coalesce(F.col("result") == "PTP", F.lit(False))


def ptp_conversion(contacts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of connected contacts that ended in a promise to pay; groups without
    a connected contact are left out."""
    connected = _connected()
    out = contacts.groupBy(*by).agg(
        F.count_if(connected).alias("connected"), F.count_if(connected & _ptp()).alias("promised")
    )
    return out.where(F.col("connected") > 0).select(
        *by, "connected", "promised", ratio("promised", "connected").alias("conversion_rate")
    )


def kept_promise_keys(promises: DataFrame) -> DataFrame:
    """Distinct (loan_id, agent_id, created_date) of Kept promises with a known agent.

    Promises carry no contact id, so a contact is matched to promises of the
    same loan and agent made on the contact's day.
    """
    return (
        promises.where((F.col("ptp_status") == "Kept") & F.col("agent_id").isNotNull())
        .select("loan_id", "agent_id", F.col("created_date").alias("contact_date"))
        .distinct()
        .withColumn("kept_match", F.lit(True))
    )


def promise_keys(promises: DataFrame) -> DataFrame:
    """Distinct (loan_id, agent_id, created_date) of all promises with a known agent."""
    return (
        promises.where(F.col("agent_id").isNotNull())
        .select("loan_id", "agent_id", F.col("created_date").alias("contact_date"))
        .distinct()
        .withColumn("recorded", F.lit(True))
    )


def kept_contacts(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    """Contacts that ended in a promise to pay which was Kept. Only contacts with a
    promise meet the promises."""
    return contacts.where(_ptp()).join(kept_promise_keys(promises).drop("kept_match"), ["loan_id", "agent_id", "contact_date"], "left_semi")


def funnel_flags(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    """Per loan: attempted, connected, promised on a connected contact, and kept
    such a promise (matched on loan, agent and the contact's day). Repeated rows
    change nothing."""
    connected = _connected()
    flags = contacts.groupBy("loan_id").agg(
        F.lit(True).alias("attempted"),
        F.bool_or(connected).alias("connected"),
        F.bool_or(connected & _ptp()).alias("promised"),
    )
    kept = kept_contacts(contacts.where(connected), promises).select("loan_id", F.lit(True).alias("kept")).distinct()
    return flags.join(kept, "loan_id", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))


def funnel(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Loan counts at each funnel stage and the step conversion rates."""
    out = flags.groupBy(*by).agg(
        F.count_if(F.col("attempted")).alias("attempted"),
        F.count_if(F.col("connected")).alias("connected"),
        F.count_if(F.col("promised")).alias("promised"),
        F.count_if(F.col("kept")).alias("kept"),
    )
    return out.select(
        *by,
        "attempted",
        "connected",
        "promised",
        "kept",
        ratio("connected", "attempted").alias("connect_rate"),
        ratio("promised", "connected").alias("promise_rate"),
        ratio("kept", "promised").alias("keep_rate"),
    )


def recovery(resolutions: DataFrame, loans: DataFrame, by: Sequence[str] = ("resolution_type",)) -> DataFrame:
    """Resolutions, resolved loans, recovered amount and its ratio to the outstanding
    principal of the distinct resolved loans of each group."""
    per_loan = resolutions.groupBy(*by, "loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("recovered_amount").alias("recovered")
    )
    joined = per_loan.join(loans.select("loan_id", "outstanding_principal"), "loan_id", "left")
    out = joined.groupBy(*by).agg(
        F.sum("n").alias("resolutions"),
        F.count(F.lit(1)).alias("resolved_loans"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast("decimal(28,2)").alias("recovered"),
        F.coalesce(F.sum("outstanding_principal"), F.lit(0)).cast("decimal(28,2)").alias("outstanding"),
    )
    return out.withColumn("recovery_rate", ratio("recovered", "outstanding"))


def resolution_days(resolutions: DataFrame, by: Sequence[str]) -> DataFrame:
    return resolutions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("resolutions"),
        F.avg("tat_days").alias("avg_tat_days"),
        F.max("tat_days").alias("max_tat_days"),
    )


def agent_productivity(agents: DataFrame, contacts: DataFrame, promises: DataFrame) -> DataFrame:
    """Per agent of `agents`, idle ones included: attempts, distinct accounts,
    active days, attempts per active day and promises taken."""
    c = contacts.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("loan_id").alias("distinct_accounts"),
        F.count_distinct("contact_date").alias("active_days"),
    )
    p = promises.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(F.count(F.lit(1)).alias("promises"))
    zero = F.lit(0).cast("long")
    return (
        agents.select("agent_id", "agent_status")
        .join(c, "agent_id", "left")
        .join(p, "agent_id", "left")
        .select(
            "agent_id",
            "agent_status",
            F.coalesce("attempts", zero).alias("attempts"),
            F.coalesce("distinct_accounts", zero).alias("distinct_accounts"),
            F.coalesce("active_days", zero).alias("active_days"),
            ratio("attempts", "active_days").alias("attempts_per_active_day"),
            F.coalesce("promises", zero).alias("promises"),
        )
    )


def branch_performance(agents: DataFrame, contacts: DataFrame, promises: DataFrame, as_of: dt.date) -> DataFrame:
    """Collection KPIs per agent's branch from summed counts.

    Facts are first reduced to one row per agent, then mapped to the agent's
    branch, so the join with the agent table sees one row per agent.
    """
    c = contacts.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_connected()).alias("connected")
    )
    due = F.col("promised_date") <= F.lit(as_of)
    p = promises.groupBy("agent_id").agg(
        F.count_if(due & F.col("ptp_status").isin("Kept", "Broken")).alias("promises_due"),
        F.count_if(due & (F.col("ptp_status") == "Kept")).alias("kept"),
    )
    branch_of = agents.select("agent_id", "branch_id")
    zero = F.lit(0).cast("long")
    rows = (
        c.join(branch_of, "agent_id", "left").select(
            "branch_id",
            F.when(F.col("agent_id").isNotNull(), F.col("agent_id")).alias("contact_agent"),
            "attempts",
            "connected",
            zero.alias("promises_due"),
            zero.alias("kept"),
        )
    ).unionByName(
        p.join(branch_of, "agent_id", "left").select(
            "branch_id",
            F.lit(None).cast("long").alias("contact_agent"),
            zero.alias("attempts"),
            zero.alias("connected"),
            "promises_due",
            "kept",
        )
    )
    out = rows.groupBy("branch_id").agg(
        F.count("contact_agent").alias("agents"),
        F.sum("attempts").alias("attempts"),
        F.sum("connected").alias("connected"),
        F.sum("promises_due").alias("promises_due"),
        F.sum("kept").alias("kept"),
    )
    return out.select(
        "branch_id",
        "agents",
        "attempts",
        "connected",
        ratio("connected", "attempts").alias("contact_rate"),
        "promises_due",
        "kept",
        ratio("kept", "promises_due").alias("ptp_success_rate"),
    )


def channel_effectiveness(contacts: DataFrame, promises: DataFrame) -> DataFrame:
    """Per channel at attempt grain: connect rate, promise rate and kept rate."""
    counts = contacts.groupBy("channel").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(_connected()).alias("connected"), F.count_if(_ptp()).alias("ptp")
    )
    kept = kept_contacts(contacts, promises).groupBy("channel").agg(F.count(F.lit(1)).alias("kept"))
    both = counts.unionByName(kept, allowMissingColumns=True).groupBy("channel")
    out = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("attempts", "connected", "ptp", "kept")])
    return out.select(
        "channel",
        "attempts",
        "connected",
        "ptp",
        "kept",
        ratio("connected", "attempts").alias("connect_rate"),
        ratio("ptp", "attempts").alias("ptp_rate"),
        ratio("kept", "ptp").alias("kept_rate"),
    )


def latest_contacts(days: DataFrame, contacts: DataFrame) -> DataFrame:
    """`days` (distinct loan_id, day) with `contact`, the loan's latest row of `contacts`
    up to that day (ties to the larger contact_id), null if it has none.

    Contacts are first reduced to the latest of each loan and day, which combines
    map-side and ignores repeats. So what one task sorts for a loan is bounded by the
    calendar, however many contacts the loan has.
    """
    fields = ["contact_ts", "contact_id", *[c for c in contacts.columns if c not in ("loan_id", "contact_ts", "contact_id")]]
    daily = contacts.groupBy("loan_id", F.to_date("contact_ts").alias("day")).agg(F.max(F.struct(*fields)).alias("contact"))
    asked = days.select("loan_id", "day", F.lit(True).alias("asked"))
    up_to_day = Window.partitionBy("loan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = daily.unionByName(asked, allowMissingColumns=True)
    return both.withColumn("contact", F.max("contact").over(up_to_day)).where("asked").select("loan_id", "day", "contact")


def attribute_resolutions(resolutions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Agent of each resolution: the agent of the loan's latest contact (with a
    known agent) on or before the resolution date, ties to the larger contact id."""
    known = contacts.where(F.col("agent_id").isNotNull()).select("loan_id", "contact_ts", "contact_id", "agent_id")
    days = resolutions.select("loan_id", F.col("resolution_date").alias("day")).distinct()
    agents = latest_contacts(days, known).select("loan_id", F.col("day").alias("resolution_date"), F.col("contact.agent_id").alias("agent_id"))
    return resolutions.join(agents, ["loan_id", "resolution_date"], "left").select(*resolutions.columns, "agent_id")


def agent_kpis(
    contacts: DataFrame, promises: DataFrame, attributed: DataFrame, loans: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per agent and month: contacts, distinct loans, contact rate, promise success
    rate, recoveries, recovery rate and mean resolution days.

    Each fact is aggregated to (agent, month) on its own, then the three are
    stacked and summed, which replaces two full outer joins with one grouping.
    """
    day = F.lit(as_of)
    zero = F.lit(0).cast("long")
    null_l = F.lit(None).cast("long")
    money0 = F.lit(None).cast("decimal(28,2)")

    def month(c: str) -> Column:
        return F.trunc(F.col(c), "month").alias("month")

    c = (
        contacts.where(F.col("agent_id").isNotNull() & (F.col("contact_date") <= day))
        .groupBy("agent_id", month("contact_date"))
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.count_distinct("loan_id").alias("distinct_accounts"),
            F.count_if(_connected()).alias("connected"),
        )
        .select(
            "agent_id", "month", "contacts", "distinct_accounts", "connected",
            zero.alias("kept"), zero.alias("decided"), zero.alias("resolutions"),
            money0.alias("recovered"), money0.alias("owed"), null_l.alias("tat_sum"),
        )
    )
    p = (
        promises.where(F.col("agent_id").isNotNull() & (F.col("promised_date") <= day))
        .groupBy("agent_id", month("promised_date"))
        .agg(
            F.count_if(F.col("ptp_status") == "Kept").alias("kept"),
            F.count_if(F.col("ptp_status").isin("Kept", "Broken")).alias("decided"),
        )
        .select(
            "agent_id", "month", zero.alias("contacts"), zero.alias("distinct_accounts"), zero.alias("connected"),
            "kept", "decided", zero.alias("resolutions"),
            money0.alias("recovered"), money0.alias("owed"), null_l.alias("tat_sum"),
        )
    )
    res = attributed.where(F.col("agent_id").isNotNull() & (F.col("resolution_date") <= day))
    # A loan resolved twice for one agent in a month owes its principal once.
    per_loan = res.groupBy("agent_id", month("resolution_date"), "loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("recovered_amount").alias("recovered"), F.sum("tat_days").alias("tat_days")
    )
    r = (
        per_loan.join(loans.select("loan_id", "outstanding_principal"), "loan_id", "left")
        .groupBy("agent_id", "month")
        .agg(
            F.sum("n").alias("resolutions"),
            F.sum("recovered").cast("decimal(28,2)").alias("recovered"),
            F.sum("outstanding_principal").cast("decimal(28,2)").alias("owed"),
            F.sum("tat_days").cast("long").alias("tat_sum"),
        )
        .select(
            "agent_id", "month", zero.alias("contacts"), zero.alias("distinct_accounts"), zero.alias("connected"),
            zero.alias("kept"), zero.alias("decided"), "resolutions", "recovered", "owed", "tat_sum",
        )
    )
    g = c.unionByName(p).unionByName(r).groupBy("agent_id", "month").agg(
        F.sum("contacts").alias("contacts"),
        F.sum("distinct_accounts").alias("distinct_accounts"),
        F.sum("connected").alias("connected"),
        F.sum("kept").alias("kept"),
        F.sum("decided").alias("decided"),
        F.sum("resolutions").alias("resolutions"),
        F.sum("recovered").alias("recovered"),
        F.sum("owed").alias("owed"),
        F.sum("tat_sum").alias("tat_sum"),
    )
    return g.select(
        "agent_id",
        "month",
        F.col("contacts").alias("total_accounts_handled"),
        "distinct_accounts",
        ratio("connected", "contacts").alias("contact_rate"),
        ratio("kept", "decided").alias("ptp_success_rate"),
        F.coalesce("recovered", F.lit(0)).cast("decimal(28,2)").alias("recovery_amount"),
        ratio(F.coalesce("recovered", F.lit(0)), "owed").alias("recovery_rate"),
        ratio("tat_sum", "resolutions").alias("avg_resolution_days"),
    )


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct count per group from mergeable HLL sketches.

    With 2^14 buckets the relative standard error is under 1%; small groups
    are counted exactly, and repeated rows cannot change a sketch.
    """
    return df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("approx"))
