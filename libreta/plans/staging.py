"""Staging models: typed, English-named views over the current sheet rows.

Each model takes a landed tab, keeps the current version of every sheet row
whose key cell is not '' (a whitespace-only key stays), copies the text
cells verbatim under English names and parses the date and the amount. A
malformed amount in a kept row fails the job; an unreadable date is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.functions import is_malformed_amount, parse_amount, parse_date
from libreta.operators.frames import require_key
from libreta.operators.versions import current_versions
from libreta.sources.tabs import ART, EXPENSES, MAKEUP, META_COLUMNS, TATTOOS, WITHDRAWALS, TabSpec


def stage(tab: DataFrame, spec: TabSpec, strict: bool = True) -> DataFrame:
    """Current keyed rows of a landed tab, renamed and typed.

    The key filter runs on the current version, after the latest version is
    chosen, so a row whose last edit cleared its key leaves the model, and a
    footer row with junk in its amount never reaches the strict parser.
    """
    return typed(current_versions(tab.select(*META_COLUMNS, *spec.cells)), spec, strict)


def typed(rows: DataFrame, spec: TabSpec, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The keyed rows among ``rows``, one per sheet row, renamed and typed.

    Columns named in ``keep`` are carried through. Without ``strict``, a malformed amount is NULL
    and ``malformed`` may be kept, which marks it.
    """
    kept = require_key(rows, spec.key).withColumn("malformed", is_malformed_amount(spec.amount))
    return kept.select(
        "workbook", "row_no",
        *[F.col(src).alias(dst) for src, dst in spec.text],
        parse_date(spec.date).alias(spec.date_name),
        parse_amount(spec.amount, strict=strict).alias(spec.amount_name),
        *keep,
    )


def stage_tattoos(tattoo_tab: DataFrame, strict: bool = True) -> DataFrame:
    """One row per tattoo session, with contacts, channel and client type."""
    return stage(tattoo_tab, TATTOOS, strict)


def stage_art(art_tab: DataFrame, strict: bool = True) -> DataFrame:
    """One row per artwork sold."""
    return stage(art_tab, ART, strict)


def stage_makeup(makeup_tab: DataFrame, strict: bool = True) -> DataFrame:
    """One row per makeup booking."""
    return stage(makeup_tab, MAKEUP, strict)


def stage_expenses(expense_tab: DataFrame, strict: bool = True) -> DataFrame:
    """One row per expense whose date cell is not ''; 'pendiente' stays with a NULL date."""
    return stage(expense_tab, EXPENSES, strict)


def stage_withdrawals(withdrawal_tab: DataFrame, strict: bool = True) -> DataFrame:
    """One row per owner withdrawal whose date cell is not ''; signs as recorded."""
    return stage(withdrawal_tab, WITHDRAWALS, strict)


VERSION_COLUMNS = ("extracted_at", "_live", "_amount_text")


def stage_versions(tab: DataFrame, spec: TabSpec) -> DataFrame:
    """Every version of a tab's rows in staged shape, for incremental merges.

    Nothing is filtered: ``_live`` says whether the version's key cell is
    non-empty, ``extracted_at`` orders versions, and the amount stays as
    ``_amount_text`` (``price_clp``/``amount_clp`` is a lenient parse) so a
    malformed amount in a version that a later one supersedes never fails
    a merge; the strict parse happens when the merged ledger is read.
    """
    return tab.select(
        "workbook", "row_no",
        *[F.col(src).alias(dst) for src, dst in spec.text],
        parse_date(spec.date).alias(spec.date_name),
        parse_amount(spec.amount, strict=False).alias(spec.amount_name),
        "extracted_at", (F.col(spec.key) != "").alias("_live"),
        F.col(spec.amount).alias("_amount_text"),
    )
