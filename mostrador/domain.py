"""Business constants shared across jobs."""

from datetime import date, datetime

# Reference date and time. Jobs take these as parameters so that reruns are reproducible.
TODAY = date(2026, 1, 1)
NOW = datetime(2026, 1, 1, 12)

# Order statuses.
PENDING = "pendiente"
PROCESSING = "procesando"
SHIPPED = "enviado"
DELIVERED = "entregado"
CANCELLED = "cancelado"
ORDER_STATES = (PENDING, PROCESSING, SHIPPED, DELIVERED, CANCELLED)

LAPTOPS_CATEGORY_ID = 1
COMPONENTS_CATEGORY_ID = 8

# Catalogue category assigned to products whose category is missing or unknown.
FALLBACK_CATEGORY = "Otros"
