"""Payment codes and their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    map_from_arrays,
    raise_error,
    try_element_at,
)

# Payment codes used in trip records.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}


def payment_label(code: Column, strict: bool = False) -> Column:
    """Map a payment code to its label. Unmapped codes return null, or fail the query if ``strict``."""
    labels = map_from_arrays(
        lit(list(PAYMENT_LABELS)), lit(list(PAYMENT_LABELS.values()))
    )
    label = try_element_at(labels, code)
    if strict:
        return coalesce(
            label, raise_error(format_string("Payment code %s has no label", code))
        )
    return label
