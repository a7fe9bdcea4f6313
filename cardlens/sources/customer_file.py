"""Load a customer file into bronze: drop blank rows, enforce the column contract."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from cardlens.sources.schemas import CUSTOMER_FIELDS

log = logging.getLogger(__name__)


class ContractError(ValueError):
    """Raised when an input lacks a contract column."""


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every one of ``columns`` (default: all) is NULL."""
    return df.na.drop(how="all", subset=list(columns) if columns else None)


def conform_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Fail on missing columns, warn on extra ones, project in contract order."""
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise ContractError(f"missing contract columns: {', '.join(missing)}")
    extra = [c for c in df.columns if c not in set(expected)]
    if extra:
        log.warning("dropping columns outside the contract: %s", ", ".join(extra))
    return df.select(*[F.col(c).cast("string").alias(c) for c in expected])


def load_customer_file(df: DataFrame, expected: Sequence[str] = CUSTOMER_FIELDS) -> DataFrame:
    """Bronze customers: contract columns in order, rows with any value kept."""
    return drop_blank_rows(conform_columns(df, expected))
