"""Column formulas for prepayment speeds.

SMM (single monthly mortality) is the monthly prepayment rate; CPR is SMM
annualized.  All formulas are plain Spark Column expressions so they stay in
whole-stage codegen; none clamps its input, so a CPR above 1 gives NaN and a
negative CPR gives a negative SMM, as the formulas say.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PSA benchmark: CPR rises by 0.2% a month of loan life and plateaus at month 30.
PSA_STEP = 0.002
PSA_RAMP_MONTHS = 30

# Valid range of a reported loan age (an unsigned 32-bit month count).
AGE_MAX = 4294967295


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def cpr_to_smm(cpr) -> Column:
    """smm = 1 - (1 - cpr)^(1/12)."""
    return F.lit(1.0) - F.pow(F.lit(1.0) - _col(cpr), F.lit(1.0 / 12.0))


def smm_to_cpr(smm) -> Column:
    """cpr = 1 - (1 - smm)^12."""
    return F.lit(1.0) - F.pow(F.lit(1.0) - _col(smm), F.lit(12.0))


def smm_array_to_cpr(arr) -> Column:
    """Element-wise ``smm_to_cpr`` over an array column."""
    return F.transform(_col(arr), lambda x: F.lit(1.0) - F.pow(F.lit(1.0) - x, F.lit(12.0)))


def cpr_array_to_smm(arr) -> Column:
    """Element-wise ``cpr_to_smm`` over an array column."""
    return F.transform(_col(arr), lambda x: F.lit(1.0) - F.pow(F.lit(1.0) - x, F.lit(1.0 / 12.0)))


def loan_month(age, t) -> Column:
    """Month of loan life at projection offset t (t from 0): age + t + 1."""
    return _col(age) + _col(t) + F.lit(1)


def psa_cpr(speed, loan_month_col) -> Column:
    """PSA ramp: min((speed * 0.002) * min(loan_month, 30), 1).

    Spark's ``least`` skips nulls, so a null loan month or speed would land
    on the plateau or the cap; here either gives a null CPR instead.
    """
    lm, sp = _col(loan_month_col), _num(speed)
    ramp = F.least(lm, F.lit(PSA_RAMP_MONTHS))
    return F.when(lm.isNotNull() & sp.isNotNull(),
                  F.least((sp * F.lit(PSA_STEP)) * ramp, F.lit(1.0)))


def season(loan_month_col, months) -> Column:
    """Seasoning factor: min(loan_month / max(months, 1), 1); null if an input is."""
    lm, mo = _col(loan_month_col), _num(months)
    return F.when(lm.isNotNull() & mo.isNotNull(),
                  F.least(lm / F.greatest(mo, F.lit(1.0)), F.lit(1.0)))


def logistic(incentive, midpoint, steepness) -> Column:
    """L = 1 / (1 + exp(-steepness * (incentive - midpoint)))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_num(steepness) * (_col(incentive) - _num(midpoint))))


def scurve_cpr(incentive, loan_month_col, floor, ceiling, midpoint, steepness,
               seasoning_months) -> Column:
    """Refinancing S-curve: season * (floor + (ceiling - floor) * L(incentive))."""
    lg = logistic(incentive, midpoint, steepness)
    return season(loan_month_col, seasoning_months) * (
        _num(floor) + (_num(ceiling) - _num(floor)) * lg)


def observed_smm(balance="balance", prepaid="unscheduled_principal") -> Column:
    """Observed SMM of a pool-month: prepaid / (balance + prepaid).

    The denominator is the balance left after scheduled principal, so the
    ratio is the share of it that prepaid.  Null when either input is null or
    the denominator is 0 or less.
    """
    b, u = _col(balance), _col(prepaid)
    denom = b + u
    return F.when(b.isNotNull() & u.isNotNull() & (denom > 0), u / denom)


def ratio_smm(num: Column, den: Column) -> Column:
    """Aggregate SMM: sum(prepaid) / sum(balance + prepaid), null unless den > 0."""
    return F.when(den > 0, num / den)


def valid_age(age="age") -> Column:
    """True when a reported loan age is present and in 0..4294967295."""
    a = _col(age)
    return a.isNotNull() & (a >= 0) & (a <= F.lit(AGE_MAX))


def incentive_bucket_bp(incentive) -> Column:
    """25 bp bucket: floor(round(incentive * 10000, 6) / 25) * 25, as an int."""
    b = F.round(_col(incentive) * F.lit(10000.0), 6)
    return (F.floor(b / F.lit(25.0)) * F.lit(25)).cast("int")


def with_cpr(df, smm: str = "smm", out: str = "cpr"):
    """DataFrame form of ``smm_to_cpr``: add ``out`` from a scalar or array column."""
    from pyspark.sql.types import ArrayType
    if isinstance(df.schema[smm].dataType, ArrayType):
        return df.withColumn(out, smm_array_to_cpr(smm))
    return df.withColumn(out, smm_to_cpr(smm))


def with_smm(df, cpr: str = "cpr", out: str = "smm"):
    """DataFrame form of ``cpr_to_smm``: add ``out`` from a scalar or array column."""
    from pyspark.sql.types import ArrayType
    if isinstance(df.schema[cpr].dataType, ArrayType):
        return df.withColumn(out, cpr_array_to_smm(cpr))
    return df.withColumn(out, cpr_to_smm(cpr))
