"""Turning loan requests into model features, decisions, bands and reason codes.

Every step is a row-wise projection (the category domains and the default
profile are small literals fixed at training time), so scoring a batch or a
stream of requests needs no shuffle beyond dropping re-delivered copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed answers of the request form.
EMPLOYER_CHOICES = ("Business Entity", "Government", "Self-employed", "Other")
GENDER_CHOICES = ("M", "F")

# (field, kind, bounds) in the order violations are listed.
RANGE_RULES = (
    ("ext_source_2", 300, 850),
    ("ext_source_3", 300, 850),
    ("loan_amount", 0, None),
    ("monthly_payment", 0, None),
    ("age", 18, 100),
    ("years_employed", 0, 50),
)
FIELD_ORDER = (
    "ext_source_2", "ext_source_3", "loan_amount", "monthly_payment", "age", "years_employed",
    "employer_type", "education", "gender", "debt_ratio", "late_payment_rate",
)

# Reason-code rules on raw request values: (factor, field, adverse test, favourable test).
APPROVAL_THRESHOLD = 0.20
RISK_BANDS = ((20.0, "Low"), (40.0, "Medium"))


def _in_range(c: Column, lo, hi) -> Column:
    ok = c.isNotNull()
    if lo is not None:
        ok = ok & (c >= F.lit(lo))
    if hi is not None:
        ok = ok & (c <= F.lit(hi))
    return ok


def violations(education_choices: Sequence[str]) -> Column:
    """Names of the broken fields in form order; NULL breaks its rule, text compared as stored."""
    ok = {f: _in_range(F.col(f), lo, hi) for f, lo, hi in RANGE_RULES}
    ok["employer_type"] = F.col("employer_type").isNotNull() & F.col("employer_type").isin(*EMPLOYER_CHOICES)
    ok["education"] = F.col("education").isNotNull() & (
        F.col("education").isin(*education_choices) if education_choices else F.lit(False)
    )
    ok["gender"] = F.col("gender").isNotNull() & F.col("gender").isin(*GENDER_CHOICES)
    ok["debt_ratio"] = _in_range(F.col("debt_ratio"), 0, 100)
    ok["late_payment_rate"] = _in_range(F.col("late_payment_rate"), 0, 100)
    return F.array_compact(F.array(*[F.when(~ok[f], F.lit(f)) for f in FIELD_ORDER]))


def validate_requests(requests: DataFrame, education_choices: Sequence[str]) -> DataFrame:
    """Adds ``violations`` (array) and ``valid`` (no violation)."""
    return requests.withColumn("violations", violations(education_choices)).withColumn(
        "valid", F.size("violations") == 0
    )


def map_request_fields(requests: DataFrame) -> DataFrame:
    """Form units to model units: scaled scores, negative day offsets, shares from percentages.

    Raw fields whose names equal a model column up to case (column names are
    case-insensitive) are replaced, the others are kept.
    """
    years = F.col("years_employed").cast("double")
    mapped_upper = {m.upper() for m in MAPPED_FIELDS}
    passthrough = [c for c in requests.columns if c.upper() not in mapped_upper]
    return requests.select(
        *passthrough,
        ((F.col("ext_source_2").cast("double") - 300.0) / 550.0).alias("EXT_SOURCE_2"),
        ((F.col("ext_source_3").cast("double") - 300.0) / 550.0).alias("EXT_SOURCE_3"),
        F.col("loan_amount").cast("double").alias("AMT_CREDIT"),
        F.col("monthly_payment").cast("double").alias("AMT_ANNUITY"),
        (-F.floor(F.col("age").cast("double") * 365.25)).cast("long").alias("DAYS_BIRTH"),
        F.when(years > 0, -F.floor(years * 365.25)).otherwise(F.lit(0)).cast("long").alias("DAYS_EMPLOYED"),
        F.col("gender").alias("CODE_GENDER"),
        (F.col("debt_ratio").cast("double") / 100.0).alias("BUREAU_DEBT_CREDIT_RATIO"),
        (F.col("late_payment_rate").cast("double") / 100.0).alias("LATE_PAYMENT_RATE"),
    )


MAPPED_FIELDS = (
    "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED",
    "CODE_GENDER", "BUREAU_DEBT_CREDIT_RATIO", "LATE_PAYMENT_RATE",
)


def _first_match(domain: Sequence[str], pred) -> Column:
    arr = F.array(*[F.lit(v) for v in domain]) if domain else F.array().cast("array<string>")
    return F.try_element_at(F.filter(arr, pred), F.lit(1))


def resolve_employer(domain: Sequence[str], answer: Column) -> Column:
    """Employer answer to a training ORGANIZATION_TYPE value (first match in sorted order)."""
    if not domain:
        return F.when(answer.isNotNull(), F.lit("Other"))
    first = F.lit(domain[0])
    business = _first_match(domain, lambda x: x.contains("Business") | x.contains("Entity"))
    government = _first_match(domain, lambda x: x.contains("Government") | F.lower(x).contains("gov"))
    self_emp = _first_match(domain, lambda x: x.contains("Self") | F.lower(x).contains("self"))
    return (
        F.when(answer.isNull(), F.lit(None))
        .when(answer == "Business Entity", F.coalesce(business, first))
        .when(answer == "Government", F.coalesce(government, first))
        .when(answer == "Self-employed", F.coalesce(self_emp, first))
        .otherwise(first)
    )


def resolve_education(domain: Sequence[str], answer: Column) -> Column:
    """Education answer to a training value: exact, else first containing an input word, else first."""
    if not domain:
        return F.when(answer.isNotNull(), F.lit("Higher education"))
    arr = F.array(*[F.lit(v) for v in domain])
    words = F.filter(F.split(answer, r"(?U)\s+"), lambda w: w != "")
    by_word = F.try_element_at(F.filter(arr, lambda v: F.exists(words, lambda w: v.contains(w))), F.lit(1))
    return (
        F.when(answer.isNull(), F.lit(None))
        .when(F.array_contains(arr, answer), answer)
        .otherwise(F.coalesce(by_word, F.lit(domain[0])))
    )


def resolve_categories(requests: DataFrame, organisations: Sequence[str], educations: Sequence[str]) -> DataFrame:
    return requests.select(
        "*",
        resolve_employer(list(organisations), F.col("employer_type")).alias("ORGANIZATION_TYPE"),
        resolve_education(list(educations), F.col("education")).alias("NAME_EDUCATION_TYPE"),
    )


def _impact(c: Column, adverse: Column, favourable: Column) -> Column:
    return F.when(adverse, "adverse").when(favourable, "favourable").otherwise("neutral")


def reason_codes(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, factor, value, impact) for the four rule-based factors, on raw request values."""
    e2, e3 = F.col("ext_source_2"), F.col("ext_source_3")
    dr, lp = F.col("debt_ratio"), F.col("late_payment_rate")
    factors = F.array(
        F.struct(F.lit("External score 2").alias("factor"), e2.cast("long").alias("value"),
                 _impact(e2, e2 < 600, e2 >= 750).alias("impact")),
        F.struct(F.lit("External score 3").alias("factor"), e3.cast("long").alias("value"),
                 _impact(e3, e3 < 600, e3 >= 750).alias("impact")),
        F.struct(F.lit("Debt ratio").alias("factor"), dr.cast("long").alias("value"),
                 _impact(dr, dr > 40, dr < 20).alias("impact")),
        F.struct(F.lit("Late payment rate").alias("factor"), lp.cast("long").alias("value"),
                 _impact(lp, lp > 20, lp < 5).alias("impact")),
    )
    return requests.select(key, F.inline(factors))


def decide(scored: DataFrame, t: float = APPROVAL_THRESHOLD, probability: str = "probability") -> DataFrame:
    """Risk score 100 p, approval when p < t (t in 0.05..0.50), band independent of t."""
    if not 0.05 <= t <= 0.50:
        raise ValueError("the approval threshold must lie between 0.05 and 0.50")
    p = F.col(probability)
    risk = F.lit(100.0) * p
    band = F.when(risk < RISK_BANDS[0][0], RISK_BANDS[0][1]).when(risk < RISK_BANDS[1][0], RISK_BANDS[1][1]).otherwise("High")
    return scored.select("*", risk.alias("risk_score"), (p < F.lit(t)).alias("approved"), band.alias("risk_band"))


def complete_features(mapped: DataFrame, profile: dict[str, object], columns: Sequence[str], types: dict[str, str],
                      keep: Sequence[str] = ()) -> DataFrame:
    """Every model column: request values where given, else the profile default, in training order.

    A numeric default stays a double, as the median of whole numbers may lie between two of them.
    """
    cols = [F.col(k) for k in keep]
    for c in columns:
        if c in mapped.columns and c not in keep:
            cols.append(F.col(c).cast(types[c]).alias(c))
        elif c not in keep:
            cols.append(F.lit(profile.get(c)).cast("string" if types[c] == "string" else "double").alias(c))
    return mapped.select(*cols)
