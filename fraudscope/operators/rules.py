"""Rule-based risk scoring and flagging.

Rules are plain boolean ``Column`` expressions, so any table can be scored and the result
stays a single projection inside whole-stage codegen. A rule on a null value does not hold.
"Chance p" rules use the repeatable per-key draw ``uniform(salt, key) < p``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import flag, uniform

#: Merchant ids the basic feed treats as risky.
RISKY_FEED_MERCHANTS = (101, 202, 303)


def _holds(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def risk_score(base: float, rules: Iterable[tuple[Column, float]], cap: float = 0.99
               ) -> Column:
    """``min(cap, base + sum of the weights of the rules that hold)``."""
    total = F.lit(float(base))
    for rule, weight in rules:
        total = total + F.when(_holds(rule), F.lit(float(weight))).otherwise(F.lit(0.0))
    return F.least(total, F.lit(float(cap)))


def basic_feed_rules(merchant: str = "merchant_id", amount: str = "amount",
                     channel: str = "channel") -> list[tuple[Column, float]]:
    """Basic feed preset (base 0.04): risky merchant +0.05, amount over 800 +0.02,
    online +0.01."""
    return [(F.col(merchant).isin(*RISKY_FEED_MERCHANTS), 0.05),
            (F.col(amount) > 800, 0.02),
            (F.col(channel) == "online", 0.01)]


def segment_feed_rules(merchant: str = "merchant_id", amount: str = "amount",
                       channel: str = "channel", country: str = "country",
                       segment: str = "customer_segment") -> list[tuple[Column, float]]:
    """Segmented feed preset (base 0.04): the basic rules plus country US +0.02 and the vip
    segment +0.01."""
    return basic_feed_rules(merchant, amount, channel) + [
        (F.col(country) == "US", 0.02), (F.col(segment) == "vip", 0.01)]


def ecommerce_feed_rules(merchant: str = "merchant_id", amount: str = "amount",
                         channel: str = "channel") -> list[tuple[Column, float]]:
    """E-commerce feed preset (base 0.05): risky merchant +0.05, amount over 1000 +0.02,
    online +0.01."""
    return [(F.col(merchant).isin(*RISKY_FEED_MERCHANTS), 0.05),
            (F.col(amount) > 1000, 0.02),
            (F.col(channel) == "online", 0.01)]


def card_rules(risky_merchant: Column, amount: str = "amount", card_type: str = "card_type",
               attempts: str = "attempts") -> list[tuple[Column, float]]:
    """Card preset (base 0.03): high-risk merchant +0.04, amount over 1000 +0.02,
    debit +0.03, more than 3 attempts +0.03."""
    return [(risky_merchant, 0.04), (F.col(amount) > 1000, 0.02),
            (F.col(card_type) == "debit", 0.03), (F.col(attempts) > 3, 0.03)]


#: Base rate of each preset; the rules are ``basic_feed_rules``, ``segment_feed_rules``,
#: ``ecommerce_feed_rules`` and ``card_rules``.
PRESETS: Mapping[str, float] = {"basic": 0.04, "segment": 0.04, "ecommerce": 0.05, "card": 0.03}


def flag_any(rules: Iterable[Column]) -> Column:
    """1 when any rule holds, else 0."""
    rules = [_holds(r) for r in rules]
    out = rules[0]
    for r in rules[1:]:
        out = out | r
    return flag(out)


def flag_all(rules: Iterable[Column]) -> Column:
    """1 when every rule holds, else 0 (a null anywhere fails)."""
    rules = [_holds(r) for r in rules]
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return flag(out)


def chance(p: float | Column, salt: str, key: str = "transaction_id") -> Column:
    """True for a repeatable share ``p`` of keys."""
    return uniform(salt, F.col(key)) < (p if isinstance(p, Column) else F.lit(float(p)))


def any_rules(entry_mode: str = "entry_mode", amount: str = "amount", mcc: str = "mcc",
              city: str = "city", key: str = "transaction_id", watched_city: str = "Ostfenmouth",
              salt: str = "flag_any") -> list[Column]:
    """Manual entry; amount over 300; a category other than groceries (5411) and restaurants
    (5812); or a 20% chance in the watched city."""
    return [F.col(entry_mode) == "manual", F.col(amount) > 300,
            F.col(mcc).isNotNull() & ~F.col(mcc).isin("5411", "5812"),
            (F.col(city) == watched_city) & chance(0.2, salt, key)]


def all_rules(mcc: str = "mcc", amount: str = "amount", age: str = "age",
              card_type: str = "card_type", key: str = "transaction_id",
              salt: str = "flag_all") -> list[Column]:
    """Risky category (5732, 5812, 5094), ``100 < amount < 500``, age 20 to 30, and a chance
    of 2% for credit or 1% for debit cards (other card types fail)."""
    p = F.when(F.col(card_type) == "credit", 0.02).when(F.col(card_type) == "debit", 0.01)
    return [F.col(mcc).isin("5732", "5812", "5094"),
            (F.col(amount) > 100) & (F.col(amount) < 500),
            F.col(age).between(20, 30),
            p.isNotNull() & (uniform(salt, F.col(key)) < p)]


def relabel(df: DataFrame, rule: Column, label: str = "is_fraud") -> DataFrame:
    """Replace the label by a rule (1 where it holds, else 0); old labels are discarded."""
    return df.withColumn(label, flag(rule))


def amount_or_chance(amount: str = "amount", over: float = 900, p: float = 0.03,
                     salt: str = "relabel", key: str = "transaction_id") -> Column:
    """``amount > over`` or a repeatable chance ``p``; a null amount counts only via chance."""
    return _holds(F.col(amount) > over) | chance(p, salt, key)
