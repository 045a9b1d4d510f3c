"""Source tables for tests. All values are synthetic, and many are deliberately corrupted."""

import calendar
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holderscope.sources.schemas import SOURCE_SCHEMAS
from holderscope.sources.storage import create_literal_df
from holderscope.sources.tables import get_table_path

COMMON_STOCK_CODES = ("NS", "EQTY", "COM", "Y", "CORP")
BEYOND_32_BITS = 2**40


def month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def quarter(number: int) -> date:
    """Return the end date of the given quarter, where 1 is Q1 2020."""
    year_offset, quarter_index = divmod(number - 1, 4)
    return month_end(2020 + year_offset, 3 * quarter_index + 3)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def write_rows(path: Path | str, source: str, rows: Sequence[Sequence]) -> None:
    """Write source table rows to a single Parquet file. Omitted trailing columns are null."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[source])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(source_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for source in SOURCE_SCHEMAS:
        write_rows(
            get_table_path(str(source_dir), source), source, tables.get(source, [])
        )
    return str(source_dir)


def _make_cusip(permno: int, version: int = 0) -> str:
    return f"00{permno % 1000:03d}AB{version}"


def _maybe_inject_anomaly(rng: random.Random, value, *anomalies, chance: float = 0.03):
    return rng.choice(anomalies) if rng.random() < chance else value


def _generate_market_rows(rng: random.Random, securities: list[int]) -> list[tuple]:
    rows = []
    for permno in securities:
        price = rng.uniform(5, 90)
        shares = rng.randint(50, 900)
        split_year = rng.randint(2015, 2025)
        for day in (
            month_end(year, month)
            for year in range(2019, 2027)
            for month in range(1, 13)
        ):
            price *= math.exp(rng.gauss(0, 0.07))
            split_factor = 3.0 if day.year < split_year else 1.0
            offsets = _maybe_inject_anomaly(
                rng, [rng.randint(0, 2)], [], [0, 0], [0, day.day - 1], chance=0.2
            )
            for days_early in offsets:
                quote = round(price * split_factor * rng.uniform(0.99, 1.01), 2)
                numeric_values = (
                    shares / split_factor,
                    quote,
                    split_factor,
                    split_factor,
                )
                rows.append(
                    (
                        permno,
                        day - timedelta(days_early),
                        *(
                            _maybe_inject_anomaly(rng, x, 0.0, math.nan, -x)
                            for x in numeric_values
                        ),
                        *(
                            _maybe_inject_anomaly(rng, x, x.lower(), x + " ", "ACOR")
                            for x in COMMON_STOCK_CODES
                        ),
                    )
                )
    return rows


def _generate_id_history(rng: random.Random, securities: list[int]) -> list[tuple]:
    rows = [(securities[0], "", None, None), (7, None, None, None)]
    for permno in securities[:-1]:
        change_date = quarter(rng.randint(1, 20)) + timedelta(rng.randint(-1, 1))
        rows.append((permno, _make_cusip(permno), date(1999, 1, 1), change_date))
        rows.append((permno, _make_cusip(permno, 1), change_date, None))
    reassigned_rows = [
        (old + 1, _make_cusip(old), quarter(9), quarter(7)) for old in securities[20:25]
    ]
    return rows + reassigned_rows


def _generate_filings_and_positions(
    rng: random.Random, managers: list[int], securities: list[int]
) -> tuple[list, list]:
    filings, positions = [], []
    for index, mgrno in enumerate(managers):
        portfolio_size = len(securities) if index == 0 else rng.randint(1, 18)
        turnover_rate = (0.03, 0.12, 0.4)[index % 3]
        name = f"Fünd {index % 22}, L.P."
        portfolio: dict[int, float] = {}
        for number in range(rng.randint(-6, 3), rng.randint(20, 28)):
            retained = (
                (s, shares)
                for s, shares in portfolio.items()
                if rng.random() > turnover_rate
            )
            portfolio = {
                s: shares * rng.choice((1, 1, 0.5, 1.5)) for s, shares in retained
            }
            while len(portfolio) < portfolio_size:
                portfolio.setdefault(
                    rng.choice(securities), float(rng.randint(100, 30_000))
                )
            if rng.random() < 0.06:
                continue
            rdate = quarter(number) - timedelta(_maybe_inject_anomaly(rng, 0, 20))
            for delay in _maybe_inject_anomaly(
                rng, [0], [1], [0, 2], [-1], [6], chance=0.15
            ):
                fdate = quarter(number + delay) - timedelta(
                    _maybe_inject_anomaly(rng, 0, 3)
                )
                malformed_names = (f"  {name.upper()} ", "", ".,", name * 300)
                reported_name = _maybe_inject_anomaly(
                    rng, name, *malformed_names, chance=0.1
                )
                filings.append((mgrno, rdate, fdate, reported_name))
                if rng.random() > 0.05:
                    positions += [
                        (mgrno, fdate, *line_item)
                        for line_item in _lines(rng, portfolio)
                    ]
    return filings, positions


def _lines(rng: random.Random, portfolio: dict[int, float]) -> list[tuple[str, float]]:
    line_items = []
    for permno, shares in portfolio.items():
        for version in _maybe_inject_anomaly(rng, [rng.randint(0, 1)], [0, 1]):
            cusip = _make_cusip(permno, version)
            reported_cusip = _maybe_inject_anomaly(
                rng,
                cusip,
                cusip.lower(),
                f" {cusip}",
                cusip + "7",
                cusip[2:],
                "",
                "N/A",
            )
            reported_shares = _maybe_inject_anomaly(
                rng, shares, 0.0, -0.0, -shares, math.nan, shares * 1000
            )
            line_items.append((reported_cusip, reported_shares))
    return line_items


def _generate_manager_classes(
    rng: random.Random, managers: list[int], years: range
) -> list[tuple]:
    rows = []
    for index, mgrno in enumerate(managers[:-3]):
        for year in years:
            for version in _maybe_inject_anomaly(rng, [1], [], [1, 2], chance=0.25):
                base_tqi = ("DED", "QIX", "TRA")[index % 3]
                tqi = _maybe_inject_anomaly(
                    rng, base_tqi, "DED", "TRA", "qix", chance=0.2
                )
                manager_type = rng.choice(("BNK", "INV", "IIA"))
                class_codes = (
                    manager_type,
                    tqi,
                    base_tqi,
                    "LVA",
                    "SGR",
                    "G&I",
                    "VAL",
                    "SEN",
                    "NON",
                )
                rows.append((mgrno, version, 900 + index % 19, year, *class_codes))
    return rows


def _corrupt_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Inject random nulls and duplicate rows, then randomize the row order."""
    corrupted = [
        tuple(_maybe_inject_anomaly(rng, value, None, chance=0.01) for value in row)
        for row in rows
    ]
    corrupted += rng.sample(corrupted, len(corrupted) // 15)
    rng.shuffle(corrupted)
    return corrupted


def _format_class_file_lines(rng: random.Random, rows: list[tuple]) -> list[str]:
    lines = ["", " \t\r", "12 1", "1,204 12.5 " + "9" * 22 + " n/a INV"]
    for row in rows:
        separator = rng.choice((" ", "\t", "   "))
        line = separator.join("." if value is None else str(value) for value in row)
        lines.append(
            _maybe_inject_anomaly(
                rng, line, f"  {line}\r", f"{line} a remark", chance=0.2
            )
        )
    return lines
