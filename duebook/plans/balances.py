"""Running payment totals, outstanding balances and realized yields per loan."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    date_sub,
    element_at,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from duebook.functions.dates import whole_months
from duebook.functions.money import to_cents, to_dollars
from duebook.operators.rows import nulls_last
from duebook.operators.sequences import Sequences, sum_before
from duebook.operators.sizing import task_count
from duebook.plans.book import AS_OF, open_book
from duebook.plans.schedule import get_schedulable_loans
from duebook.plans.star import payment_date

SETTLEMENT_TOLERANCE = 0.005

# An annual growth factor outside this range most likely indicates a data quality issue.
GROWTH_RANGE = (0.01, 100.0)
DAYS_PER_YEAR = 365
# Newton's method needs fewer than ten iterations on real loans, and stops once it has converged.
NEWTON_MAX_ITERATIONS = 100
NEWTON_TOLERANCE = 1e-10


def build_loan_statements(payments: DataFrame) -> DataFrame:
    """Number each loan's timestamped payments in order and add the running total ``paid_to_date``."""
    amount_cents = to_cents(col("amount"))
    timestamped_payments = payments.where("timestamp_utc IS NOT NULL")
    order = [col("timestamp_utc"), *nulls_last("payment_id")]
    sequences = Sequences.of(timestamped_payments, ["loan_id"], order).with_running(
        rows_before=sum_before(lit(1)), cents_before=sum_before(amount_cents)
    )
    running_totals = {
        "payment_no": col("rows_before") + 1,
        "paid_to_date": to_dollars(col("cents_before") + zeroifnull(amount_cents)),
    }
    return sequences.rows.withColumns(running_totals).drop(
        "rows_before", "cents_before"
    )


def _with_cash_flows(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Add a sorted ``flows`` array to each loan, with one ``(day, cents, payments)`` per payment date.

    The array length is bounded by the date range, regardless of how many payments the loan has.
    """
    daily_flows = (
        payments.where("timestamp_utc IS NOT NULL AND amount IS NOT NULL")
        .groupBy("loan_id", payment_date().alias("day"))
        .agg(
            F.sum(to_cents(col("amount"))).alias("cents"), expr("count(*) AS payments")
        )
        .selectExpr("loan_id", "struct(day, cents, payments) AS flow")
    )
    return (
        loans.selectExpr("loan_id", "struct(*) AS loan")
        .unionByName(daily_flows, allowMissingColumns=True)
        .repartition(task_count(daily_flows), "loan_id")
        .groupBy("loan_id")
        .agg(expr("any_value(loan, true) AS loan"), expr("collect_list(flow) AS flows"))
        .where("loan IS NOT NULL")
        .selectExpr("loan.*", "sort_array(flows) AS flows")
    )


def compute_outstanding_balances(
    loans: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Roll each schedulable loan forward to ``as_of``, applying interest and actual payments.

    At every monthly due date, interest first accrues on a positive balance, then payments made up
    to that day are deducted. Interest simply compounds between periods with payments, so the fold
    takes one step per payment date.
    """
    origination_date = col("origination_date")
    periods = col("periods")

    def accrue(state: Column, through_period: Column, paid_cents: Column) -> Column:
        compound_rate = expm1((through_period - state["period"]) * log1p("rate"))
        interest = when(
            state["balance"] > 0, state["balance"] * compound_rate
        ).otherwise(0.0)
        return struct(
            through_period.alias("period"),
            (state["balance"] + interest - paid_cents / 100).alias("balance"),
            (state["interest"] + interest).alias("interest"),
            (state["cents"] + paid_cents).alias("cents"),
        )

    def assign_period(flow: Column) -> Column:
        period = greatest(
            whole_months(origination_date, date_sub(flow["day"], 1)) + 1, lit(1)
        )
        return struct(
            least(period, periods).alias("period"), flow["cents"].alias("cents")
        )

    closing_state = aggregate(
        transform("flows", assign_period),
        expr(
            "struct(0 AS period, principal_amount AS balance, 0D AS interest, 0D AS cents)"
        ),
        lambda state, flow: accrue(state, flow["period"], flow["cents"]),
        lambda state: accrue(state, periods, lit(0.0)),
    )
    balance = col("closing.balance")
    terms = get_schedulable_loans(loans).select(
        "loan_id", "principal_amount", "rate", origination_date
    )
    return (
        _with_cash_flows(
            terms.where(origination_date <= as_of),
            payments.where(payment_date() <= as_of),
        )
        .withColumn("periods", whole_months(origination_date, lit(as_of)))
        .withColumn("closing", closing_state)
        .select(
            "loan_id",
            periods,
            col("closing.interest").alias("interest_charged"),
            to_dollars(col("closing.cents")).alias("paid_amount"),
            when(F.abs(balance) <= SETTLEMENT_TOLERANCE, 0.0)
            .otherwise(balance)
            .alias("balance"),
        )
    )


def _solve_log_growth(receipts: Column) -> Column:
    """Solve ``ln(sum(share * exp(-x * years))) = 0`` for x, given receipts in date order.

    The left side is convex and decreasing, so Newton's method converges from any initial guess.
    Exponents are shifted by the largest one to avoid overflow (log-sum-exp). Returns null if the
    method has not converged within ``NEWTON_MAX_ITERATIONS``.
    """

    def newton_step(state: Column, _: Column) -> Column:
        x = state["x"]
        reference_years = element_at(receipts, when(x < 0, -1).otherwise(1))["years"]

        def add_receipt(acc: Column, receipt: Column) -> Column:
            discounted_value = receipt["share"] * exp(
                x * (reference_years - receipt["years"])
            )
            return struct(
                (acc["value"] + discounted_value).alias("value"),
                (acc["moment"] + discounted_value * receipt["years"]).alias("moment"),
            )

        def update_estimate(acc: Column) -> Column:
            residual = log(acc["value"]) - x * reference_years
            delta = try_divide(residual * acc["value"], acc["moment"])
            return struct((x + delta).alias("x"), F.abs(delta).alias("change"))

        next_state = aggregate(
            receipts,
            expr("struct(0D AS value, 0D AS moment)"),
            add_receipt,
            update_estimate,
        )
        return when(state["change"] > NEWTON_TOLERANCE, next_state).otherwise(state)

    def get_converged_root(state: Column) -> Column:
        return when(state["change"] <= NEWTON_TOLERANCE, state["x"])

    iterations = array_repeat(lit(0), NEWTON_MAX_ITERATIONS)
    return aggregate(
        iterations,
        expr("struct(0D AS x, 1D AS change)"),
        newton_step,
        get_converged_root,
    )


def compute_realized_yields(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each closed loan's annual growth factor (1 + IRR) from its principal and receipts.

    Receipts are the positive payments after the origination date; 1.08 means 8 percent a year.
    """
    receipts_sql = f"""transform(filter(flows, flow -> flow.day > origination_date), flow -> struct(
        datediff(flow.day, origination_date) / {DAYS_PER_YEAR} AS years,
        flow.cents / 100 / principal_amount AS share,
        flow.payments AS payments))"""
    closed_loans = loans.where("status = 'closed' AND principal_amount > 0").select(
        "loan_id", "principal_amount", "interest_rate", "origination_date"
    )
    growth = col("growth")
    return (
        _with_cash_flows(closed_loans, payments.where("amount > 0"))
        .withColumn("flows", expr(receipts_sql))
        .withColumn(
            "growth", when(size("flows") > 0, exp(_solve_log_growth(col("flows"))))
        )
        .select(
            "loan_id",
            "interest_rate",
            expr(
                "aggregate(flows, 0L, (total, flow) -> total + flow.payments) AS receipts"
            ),
            when(F.round(growth, 12).between(*GROWTH_RANGE), growth).alias(
                "growth_factor"
            ),
        )
    )


def loan_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loan's payments in chronological order, with a running total."""
    book = open_book(spark, data_dir)
    payments = book.payments_on(book.loans, "principal_amount").select(
        "loan_id", "payment_id", "timestamp_utc", "amount", "principal_amount"
    )
    return build_loan_statements(payments).selectExpr(
        "loan_id",
        "payment_no",
        "payment_id",
        "timestamp_utc",
        "amount",
        "paid_to_date",
        "if(principal_amount > 0, paid_to_date / principal_amount, NULL) AS principal_multiple",
    )


def loan_outstanding_balance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each loan's balance at the as-of date, based on accrued interest and actual payments."""
    book = open_book(spark, data_dir)
    return compute_outstanding_balances(book.loans, book.payments, as_of)


def loan_realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the realized annual return of each closed loan."""
    book = open_book(spark, data_dir)
    return compute_realized_yields(book.loans, book.payments)
