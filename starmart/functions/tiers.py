"""Count-based segmentations.

The reports segment customers by how many invoices or orders they have; each
report has its own limits and labels, given as ``(minimum, label)`` pairs from
the highest tier down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice-count segments of the customer segment view and its count report.
INVOICE_SEGMENTS = ((20, "PREMIUM"), (5, "STANDARD"), (1, "Nuevos"))
# Loyalty tiers of the order exercises.
LOYALTY_TIERS = ((20, "Premium"), (10, "Plata"), (1, "Bronce"))
# Order-count segments of the segment revenue exercise.
ORDER_SEGMENTS = ((20, "Premium"), (5, "Standard"), (1, "Nuevo"))
# Segments of the customer segment summary procedure.
NAME_SEGMENTS = ((20, "Premium"), (0, "Standard"))


def tier(count: Column | str, tiers: tuple[tuple[int, str], ...]) -> Column:
    """Label of the first tier whose minimum ``count`` reaches; NULL below all."""
    c = F.col(count) if isinstance(count, str) else count
    expr = None
    for minimum, label in tiers:
        expr = F.when(c >= minimum, F.lit(label)) if expr is None else expr.when(c >= minimum, F.lit(label))
    return expr
