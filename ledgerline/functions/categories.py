"""Rules that map dirty spellings onto canonical labels.

The rules are data (ordered lists of prefixes and labels) turned into one ``CASE WHEN``
expression, so the same rule list drives Spark and can be printed for review.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import col

# Canonical product labels.
PRODUCTS = ["Headphones", "Smartphone", "Coffee Machine", "Tablet", "Laptop", "Other"]

# Warehouse product rules: first matching prefix of the trimmed lower-case name wins.
WAREHOUSE_PRODUCT_RULES = [
    (("h",), "Headphones"),
    (("s", "phone"), "Smartphone"),
    (("c",), "Coffee Machine"),
    (("t",), "Tablet"),
    (("l",), "Laptop"),
]

# Exploration product rules: as the warehouse rules, plus 'ear' (earbuds) for Headphones.
NOTEBOOK_PRODUCT_RULES = [
    (("h", "ear"), "Headphones"),
    (("s", "phone"), "Smartphone"),
    (("c",), "Coffee Machine"),
    (("t",), "Tablet"),
    (("l",), "Laptop"),
]

# Status spellings, compared trimmed and lower-case.
STATUS_RULES = [
    (("completed", "complete"), "Completed"),
    (("pending",), "Pending"),
    (("failed",), "Failed"),
]
STATUS_OTHERWISE = "Not specified"


def classify_product(c, rules=WAREHOUSE_PRODUCT_RULES, otherwise: str = "Other") -> Column:
    """Canonical product of a raw name by the first matching prefix; NULL is ``otherwise``."""
    name = F.lower(F.trim(col(c)))
    expr = None
    for prefixes, label in rules:
        cond = None
        for p in prefixes:
            cond = name.startswith(p) if cond is None else (cond | name.startswith(p))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(F.lit(otherwise)), F.lit(otherwise))


def standardize_status(c) -> Column:
    """Completed, Pending, Failed, or 'Not specified' (also for NULL)."""
    s = F.lower(F.trim(col(c)))
    expr = None
    for spellings, label in STATUS_RULES:
        cond = s.isin(*spellings)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr, F.lit(STATUS_OTHERWISE))


def standardize_payment(c) -> Column:
    """Warehouse payment rule on the lower-case name without spaces; unknown is NULL."""
    p = F.lower(F.replace(col(c), F.lit(" "), F.lit("")))
    return (F.when(p.isin("creditcard", "credit_card"), "Credit Card")
            .when(p.contains("paypal"), "PayPal")
            .when(p.contains("cash"), "Cash"))


def squeeze_lower(c) -> Column:
    """Lower-case with all white space removed (exploration payment rule)."""
    return F.lower(F.regexp_replace(col(c), r"\s+", ""))


def capitalize_first(c) -> Column:
    """First character upper-case and the rest lower-case, like Python's ``str.capitalize``.

    A leading space stays first, so ' C001' becomes ' c001'.
    """
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def price_category(price, three_way: bool = False) -> Column:
    """'High' above 500, else 'Standard'; the three-way variant adds 'Premium' above 1000.

    A NULL price is 'Standard'.
    """
    p = col(price)
    expr = F.when(p > 1000, "Premium").when(p > 500, "High") if three_way else F.when(p > 500, "High")
    return expr.otherwise("Standard")


def fixed_value_tier(amount) -> Column:
    """Right-closed fixed bins with NULL as 0: <= 100 Low, <= 1000 Medium, else High."""
    a = F.coalesce(col(amount), F.lit(0))
    return F.when(a <= 100, "Low").when(a <= 1000, "Medium").otherwise("High")
