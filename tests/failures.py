"""Fault injection helpers for failing a job at a specific point."""

from caudal.lakehouse import Lakehouse

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def fail_after_write(lakehouse: Lakehouse, table_name: str) -> Lakehouse:
    """Return a lakehouse with the same root that raises immediately after a commit to the given table."""

    def inject_failure(committed_table: str, label: str) -> None:
        if committed_table == table_name:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    return Lakehouse(lakehouse.spark, lakehouse.root.path, on_commit=inject_failure)
