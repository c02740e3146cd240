"""Calendar and discount effects on demand."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.arithmetic import null_to_zero, ratio
from stockloom.functions.dates import is_holiday, is_weekend
from stockloom.functions.keys import all_not_null
from stockloom.sources.schemas import PAIR, PAIR_DAY

_SMALLEST_BASE_QUANTITY = 1e-6
_BASIS_POINTS = 10_000

# Terms are treated as collinear when the determinant of their correlation matrix is below this threshold.
_COLLINEAR = 1e-12


def calendar_effects(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute mean quantity per category by weekday, month and holiday, and its ratio to the category mean."""
    factors = {
        "weekday": F.weekday("date"),
        "month": F.month("date"),
        "holiday": is_holiday("date").cast("int"),
    }
    level_totals = (
        sales.filter(all_not_null("date"))
        .groupBy("product_id", *(level.alias(name) for name, level in factors.items()))
        .agg(F.count("*").alias("sale_rows"), F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category"), "product_id")
        .unpivot(
            ["category", "sale_rows", "units"], list(factors), "factor", "factor_level"
        )
        .groupBy("category", "factor", "factor_level")
        .agg(F.sum("sale_rows").alias("sale_rows"), F.sum("units").alias("units"))
    )
    factor_window = Window.partitionBy("category", "factor")
    mean = ratio("units", "sale_rows")
    category_mean = ratio(
        F.sum("units").over(factor_window), F.sum("sale_rows").over(factor_window)
    )
    return level_totals.withColumns(
        {"mean_quantity": mean, "demand_index": ratio(mean, category_mean)}
    ).drop("units")


def discount_elasticity(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per product, with elasticity as slope / intercept."""
    quantity = F.col("quantity").cast("double")
    discount = F.col("discount_pct").cast("double")
    discount_varies = F.min(discount) < F.max(discount)
    regressions = (
        sales.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_rows"),
            F.when(discount_varies, F.regr_intercept(quantity, discount)).alias(
                "base_quantity"
            ),
            F.when(discount_varies, F.regr_slope(quantity, discount)).alias("slope"),
        )
    )
    has_base_quantity = F.col("base_quantity") >= _SMALLEST_BASE_QUANTITY
    return regressions.withColumn(
        "elasticity", F.when(has_base_quantity, ratio("slope", "base_quantity"))
    )


def demand_regression(sales: DataFrame) -> DataFrame:
    """Regress ln(1 + quantity) on discount, weekend and holiday, with store-product fixed effects.

    Demeaning every column within its pair absorbs the fixed effects (Frisch-Waugh-Lovell), so one
    per-pair aggregation and one global aggregation yield three normal equations. The coefficients
    are null if the system has no unique solution.
    """
    # Integer terms keep the sums exact, so a term that is constant within a pair contributes exactly 0.
    terms = {
        "discount": F.col("discount_pct") * _BASIS_POINTS,
        "weekend": is_weekend("date"),
        "holiday": is_holiday("date"),
    }
    scales = {"discount": _BASIS_POINTS, "weekend": 1, "holiday": 1}
    observations = sales.filter(all_not_null(*PAIR_DAY)).select(
        *PAIR,
        F.log1p("quantity").alias("y"),
        *(term.cast("long").alias(name) for name, term in terms.items()),
    )
    term_pairs = [
        *combinations_with_replacement(sorted(terms), 2),
        *((name, "y") for name in terms),
    ]
    moments = (
        observations.groupBy(*PAIR)
        .agg(
            F.count("*").alias("sale_rows"),
            *(_centred_cross_product(a, b).alias(f"{a}_{b}") for a, b in term_pairs),
        )
        .agg(
            null_to_zero(F.sum("sale_rows")).alias("sale_rows"),
            *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in term_pairs),
        )
    )
    gram = [[F.col("_".join(sorted((a, b)))) for b in terms] for a in terms]
    solution = _solve_linear_system(gram, [F.col(f"{name}_y") for name in terms])
    coefficients = [
        (weight * scales[name]).alias(name) for name, weight in zip(terms, solution)
    ]
    return (
        moments.select("sale_rows", *coefficients)
        .unpivot("sale_rows", list(terms), "term", "coefficient")
        .select("term", "coefficient", "sale_rows")
    )


def _centred_cross_product(integer_col: str, other_col: str) -> Column:
    """Sum the products of two columns' deviations from their group means."""
    count = F.count("*").cast("decimal(19,0)")
    total = F.sum(integer_col).cast("decimal(19,0)")
    return ratio(
        count * F.sum(F.col(integer_col) * F.col(other_col)) - total * F.sum(other_col),
        count,
    )


def _solve_linear_system(
    gram: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""
    determinant = _determinant(gram)
    is_nonsingular = determinant > _COLLINEAR * gram[0][0] * gram[1][1] * gram[2][2]
    cramer_matrices = ([*gram[:index], rhs, *gram[index + 1 :]] for index in range(3))
    return [
        F.when(is_nonsingular, ratio(_determinant(matrix), determinant))
        for matrix in cramer_matrices
    ]


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
