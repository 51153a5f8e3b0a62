"""Delivery jobs: addresses, suppliers, shipment incidents and network planning."""

from ladlework.plans.delivery.address_quality import (
    address_repair_suggestions,
    address_validation,
    ambiguous_place_impact,
)
from ladlework.plans.delivery.capacity import capacitated_supplier_assignment
from ladlework.plans.delivery.incident import (
    affected_customer_contacts,
    affected_customers,
    anchor_distances,
    area_filter,
)
from ladlework.plans.delivery.network import (
    delivery_zones,
    new_supplier_sites,
    place_catchments,
)
from ladlework.plans.delivery.places import (
    geocode_addresses,
    normalize_places,
    validate_addresses,
)
from ladlework.plans.delivery.suppliers import (
    distance_matrix,
    geocode_facilities,
    nearest_facility,
    nearest_supplier,
    served_customer_count,
    supplier_outage_fallback,
    supplier_service_load,
)

__all__ = [
    "address_repair_suggestions",
    "address_validation",
    "affected_customer_contacts",
    "affected_customers",
    "ambiguous_place_impact",
    "anchor_distances",
    "area_filter",
    "capacitated_supplier_assignment",
    "delivery_zones",
    "distance_matrix",
    "geocode_addresses",
    "geocode_facilities",
    "nearest_facility",
    "nearest_supplier",
    "new_supplier_sites",
    "normalize_places",
    "place_catchments",
    "served_customer_count",
    "supplier_outage_fallback",
    "supplier_service_load",
    "validate_addresses",
]
