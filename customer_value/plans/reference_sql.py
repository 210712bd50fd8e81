"""Reference SQL kept beside the queries it states, for checking them.

Each ``.sql`` file in this folder computes what the query of the same name
returns, over tables registered as views under their own names.  Queries that
show some columns of another query's result are stated on top of its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


#: Columns of the customer scores that each of these queries returns.
SCORE_COLUMNS = {
    "recency_score": "id_customer, recency, r_score",
    "frequency_score": "id_customer, frequency, f_score",
    "monetary_score": "id_customer, monetary, m_score",
    "snapshot_stamp": "*",
}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    found = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    for name, columns in SCORE_COLUMNS.items():
        found[name] = f"SELECT {columns} FROM (\n{found['customer_scores']}\n) AS scores"
    return found
