"""Realised gains of coin sales, the first coins bought being the first sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.functions.columns import iso_instant, to_decimal, to_number
from rigledger.operators.accounts import mined_payouts_to_ledger
from rigledger.operators.ordered import in_ranges, with_last_before, with_running

# Coins and money are added exactly: 20 digits before the point and 16 after it.
AMOUNT = "decimal(36,16)"


def _amount(name: str) -> Column:
    """A number's text as an exact amount; one that is too large is an error, not a lost row."""
    value = to_decimal(name, AMOUNT)
    too_large = to_number(name).isNotNull() & value.isNull()
    return F.when(too_large, F.raise_error(F.concat(F.lit(f"{name} is too large: "), F.col(name))).cast(AMOUNT)).otherwise(value)


def first_in_first_out(trades: DataFrame) -> DataFrame:
    """Every sale of ``trades`` with the coins that earlier purchases cover and what those had cost.

    ``trades`` has ``asset``, ``at``, ``id`` (which orders trades of one time), ``buys`` (a boolean), ``size``
    above 0 and ``value`` without a sign, both of type ``AMOUNT``; no value is null.  A purchase is a lot of ``size`` coins that cost
    ``value``.  A sale takes coins from the oldest lots that have any left.  What it sells beyond them is never made up by later lots.
    All columns stay; ``covered`` (coins) and ``basis`` (their cost, a double) are added.

    Lots are stretches of the running total of coins bought, and so are sales, after the coins sold
    uncovered so far are taken off: each sale's cost lies between its two ends.
    """
    order = ["at", "id"]
    nothing = F.lit(0).cast(AMOUNT)
    rows = in_ranges(trades, "asset", *order)
    buys = F.col("buys")
    amounts = {
        "bought": F.when(buys, F.col("size")).otherwise(nothing),
        "spent": F.when(buys, F.col("value")).otherwise(nothing),
        "sold": F.when(buys, nothing).otherwise(F.col("size")),
    }
    rows = with_running(rows, "asset", order, sums=amounts)
    lots = rows.where(buys).select(
        "asset",
        (F.col("bought") - F.col("size")).cast(AMOUNT).alias("place"),
        F.col("size").alias("lot_size"),
        F.col("value").alias("lot_cost"),
        (F.col("spent") - F.col("value")).cast(AMOUNT).alias("cost_before"),
    )
    short = F.when(~buys, (F.col("sold") - F.col("bought")).cast(AMOUNT))
    rows = with_running(rows, "asset", order, highest={"short": short}, before=True).where(~buys)
    short_before = F.greatest(F.coalesce("short", nothing), nothing)
    short_after = F.greatest(short_before, (F.col("sold") - F.col("bought")).cast(AMOUNT))
    end = (F.col("sold") - short_after).cast(AMOUNT)
    covered = (F.col("size") - (short_after - short_before)).cast(AMOUNT)
    sales = rows.select(*trades.columns, covered.alias("covered"), end.alias("end"), (end - covered).cast(AMOUNT).alias("start"))
    ends = sales.select("*", F.explode(F.array("start", "end")).alias("place"))
    found = with_last_before(ends, lots, "asset", "place")
    lot = F.struct("place", "last")
    both = found.groupBy(*trades.columns, "covered", "start", "end").agg(F.min(lot).alias("first"), F.max(lot).alias("final"))

    def part(lot: str, coins: Column) -> Column:
        return F.col(f"{lot}.last.lot_cost").cast("double") * coins.cast("double") / F.col(f"{lot}.last.lot_size").cast("double")

    first_end = F.col("first.last.place") + F.col("first.last.lot_size")
    between = F.col("final.last.cost_before") - F.col("first.last.cost_before") - F.col("first.last.lot_cost")
    over_several = part("first", first_end - F.col("start")) + between.cast("double") + part("final", F.col("end") - F.col("final.last.place"))
    one_lot = F.col("first.last.place") == F.col("final.last.place")
    basis = F.when(F.col("covered") == 0, 0.0).when(one_lot, part("first", F.col("covered"))).otherwise(over_several)
    return both.select(*trades.columns, "covered", basis.alias("basis"))


def _exchange_trades(fills: DataFrame) -> DataFrame:
    """Usable fills as trades of their product; repeated fills (same trade id and product) count once.

    Fills whose time, size or total can't be read, or whose size isn't above 0, are left out.
    """
    trades = fills.dropDuplicates(["trade_id", "product"]).select(
        F.col("product").alias("asset"),
        iso_instant("created_at").alias("at"),
        F.col("trade_id").alias("id"),
        (F.col("side") == "BUY").alias("buys"),
        _amount("size").alias("size"),
        F.abs(_amount("total")).alias("value"),
        "side",
    )
    return trades.where("side in ('BUY', 'SELL') and at is not null and size > 0 and value is not null").drop("side")


def _gain() -> Column:
    """Proceeds of the covered part of a sale, less its cost."""
    size, covered, value = (F.col(c).cast("double") for c in ("size", "covered", "value"))
    return value * covered / size - F.col("basis")


def fills_fifo_gains(fills: DataFrame) -> DataFrame:
    """Covered coins, their cost and the gain of every sale among exchange fills, in the product's quote currency.

    Portfolios are pooled.
    """
    return first_in_first_out(_exchange_trades(fills)).select(
        F.col("id").cast("bigint").alias("trade_id"),
        F.col("asset").alias("product"),
        F.col("at").alias("sold_at"),
        F.col("size").cast("double").alias("size"),
        F.col("covered").cast("double").alias("covered_size"),
        F.col("basis").alias("cost_basis"),
        F.col("value").cast("double").alias("proceeds"),
        _gain().alias("gain"),
    )


def yearly_tax_report(fills: DataFrame, payouts: DataFrame, prices: DataFrame, currency: str = "USD") -> DataFrame:
    """Mining income, and sales with their cost and gain, per UTC year and coin.

    Mined coins are lots that cost what they were worth when they were received; payouts without a price, or without
    an amount above 0, are none.  Only products quoted in ``currency`` count.  Mined lots come before trades of the same time.
    """
    quoted = _exchange_trades(fills).where(F.col("asset").endswith(f"-{currency}"))
    trades = quoted.withColumn("asset", F.lower(F.expr(f"left(asset, length(asset) - {len(currency) + 1})")))
    entries = mined_payouts_to_ledger(payouts, prices).where("price_per_coin is not null and amount > 0")
    lots = entries.groupBy(F.col("coin").alias("asset"), F.timestamp_seconds("unix").alias("at")).agg(
        F.lit(-1).cast("long").alias("id"),
        F.lit(True).alias("buys"),
        F.sum(F.col("amount").cast(AMOUNT)).cast(AMOUNT).alias("size"),
        F.sum((F.col("amount") * F.col("price_per_coin")).cast(AMOUNT)).cast(AMOUNT).alias("value"),
    )
    key = [F.year(F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86_400).cast("int"))).alias("year"), F.col("asset").alias("coin")]
    mined = lots.groupBy(*key).agg(F.sum("size").alias("mined_coins"), F.sum("value").alias("mined_income"))
    sold = first_in_first_out(trades.unionByName(lots)).groupBy(*key).agg(
        F.sum("size").alias("sold_coins"),
        F.sum("value").alias("proceeds"),
        F.sum("covered").alias("covered_coins"),
        F.sum("basis").alias("cost_basis"),
        F.sum(_gain()).alias("gain"),
    )
    sums = [c for c in [*mined.columns, *sold.columns] if c not in ("year", "coin")]
    both = mined.join(sold, ["year", "coin"], "full")
    return both.select("year", "coin", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in sums))
