"""Month-end close pipeline: load the detail files, then build, export and re-import Form 101."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledgerload.errors import LoadError
from ledgerload.feeds import (
    ACCOUNTS,
    BALANCES,
    FORM_GROUPS,
    LEDGER_ACCOUNTS,
    POSTINGS,
    RATES,
)
from ledgerload.functions.money import total
from ledgerload.plans.detail_layer import detail_table, load_detail_layer
from ledgerload.plans.report_transfer import (
    FORM_COPY_TABLE,
    FORM_TABLE,
    export_report,
    import_report,
)
from ledgerload.report.form_101 import COMPUTED_SCHEMA, form_101, store_form
from ledgerload.runlog.store import RunLog
from ledgerload.tables.catalog import CatalogWarehouse

JOB = "close"


class MonthEndCloseError(LoadError):
    """Raised when a step fails. Pass ``close_id`` to :func:`close_month` to resume at that step."""

    def __init__(self, close_id: int, step: str):
        super().__init__(f"close {close_id} stopped at its {step} step")
        self.close_id = close_id
        self.step = step


def close_month(
    input_dir: str,
    export_dir: str,
    warehouse: CatalogWarehouse,
    *,
    close_id: int | None = None,
) -> int:
    """Load the detail layer, build the form, export it and import the files into the copy table.

    Each step reads the previous step's output, and a failure stops the pipeline. Returns the run ID
    of the close. The load, export and import are logged under the next three IDs, so a restart also
    resumes those runs instead of starting new ones.

    The copy table is created with the form's schema. If an existing copy table rejects any row, the
    import fails, so a close never succeeds with an incomplete form.
    """
    run_log = RunLog(warehouse)
    form_table = warehouse.table(FORM_TABLE)
    copy_table = warehouse.table(FORM_COPY_TABLE)
    copy_table.create_if_missing(COMPUTED_SCHEMA)

    def build_form() -> None:
        feeds = (BALANCES, POSTINGS, ACCOUNTS, RATES, LEDGER_ACCOUNTS)
        store_form(
            form_101(*[detail_table(warehouse, feed).read() for feed in feeds]),
            form_table,
        )

    finished_steps = set() if close_id is None else run_log.finished_steps(close_id)
    with run_log.run(JOB, "Month-end close started", log_id=close_id) as run_id:
        steps = {
            "load": lambda: load_detail_layer(input_dir, warehouse, log_id=run_id + 1),
            "build": build_form,
            "export": lambda: export_report(
                form_table, export_dir, run_log, log_id=run_id + 2
            ),
            "import": lambda: import_report(
                export_dir, copy_table, run_log, log_id=run_id + 3, allow_rejects=False
            ),
        }
        for name in (name for name in steps if name not in finished_steps):
            try:
                steps[name]()
            except Exception as error:
                raise MonthEndCloseError(run_id, name) from error
            run_log.finish_step(run_id, JOB, name)
    return run_id


def compute_monthly_totals(form_df: DataFrame) -> DataFrame:
    """Compute a form's monthly control totals: the row count and the sum of each group."""
    return form_df.groupBy("from_date").agg(
        count("*").alias("ledger_accounts"),
        *[total(f"{group}_total").alias(f"{group}_total") for group in FORM_GROUPS],
    )
