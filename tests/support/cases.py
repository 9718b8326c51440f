"""A builder for test catalogs that are small enough to verify by hand."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import count

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))
LIVE_VALUE, DRAFT_VALUE = 1.0, 2.0
ZONES = {"North": 1, "South": 2}


class ScenarioBuilder:
    """Build the input tables for a test scenario.

    By default, card `n` has service code `S<n>`, version 1 valid from February, and two tiers
    per zone.
    """

    def __init__(self):
        self.tables = defaultdict(list)
        self.ids = count(1)
        for kind in ("package", "usage", "band", "rate_type"):
            self.add("catalog_codes", code_id=1, kind=kind, code="any")
        for name, zone_id in ZONES.items():
            self.add("catalog_codes", code_id=zone_id, kind="zone", code=name)
        for kind in ("plan", "zone_model", "time_model"):
            self.add("model_versions", model_id=1, kind=kind, model_version=2)

    def add(self, table, **row):
        self.tables[table].append(row)

    def card(
        self,
        card_id,
        since=FEBRUARY,
        live_zones=ZONES,
        draft_header=True,
        plan_version=2,
    ):
        self.add("catalog_codes", code_id=card_id, kind="service", code=f"S{card_id}")
        link_key = {"package_id": 1, "service_id": card_id, "usage_id": 1}
        self.add(
            "plan_links",
            plan_id=1,
            plan_version=plan_version,
            card_id=card_id,
            **link_key,
        )
        self.add("card_versions", card_id=card_id, card_version=1, valid_from=since)
        if draft_header:
            self.add("card_versions", card_id=card_id, card_version=0)
        for zone in ZONES:
            self.entry(card_id, 0, zone, DRAFT_VALUE)
        for zone in live_zones:
            self.entry(card_id, 1, zone, LIVE_VALUE)

    def entry(self, card_id, version, zone, value, zone_model_version=2):
        row_id = next(self.ids)
        self.add(
            "card_entries",
            entry_id=row_id,
            card_id=card_id,
            card_version=version,
            zone_model_id=1,
            zone_model_version=zone_model_version,
            zone_id=ZONES[zone],
            time_model_id=1,
            time_model_version=2,
            band_id=1,
            rate_type_id=1,
        )
        self.add("card_elements", element_id=row_id, entry_id=row_id, module_code=1)
        for tier in (1, 2):
            self.add(
                "card_params", element_id=row_id, slot=4, tier=tier, param_value=value
            )

    def map(self, service, destination, card_id, zone="North", tier=0):
        codes = dict.fromkeys(
            ("package_code", "band_name", "usage_code", "rate_type_code"), "any"
        )
        target = {
            "service_code": f"S{card_id}",
            "zone_name": zone,
            "tier": tier,
            **codes,
        }
        self.add("price_mapping", service=service, destination=destination, **target)

    def batch(self, batch_id, *lines, effective_at=MARCH, status=0, line_status=None):
        """Add a price batch and its lines, each a (service, destination, price) tuple."""
        file_name = f"{batch_id}.csv"
        record = {
            "file_name": file_name,
            "effective_at": effective_at,
            "status": status,
        }
        self.add("price_batches", batch_id=batch_id, **record)
        for service, destination, price in lines:
            amount = None if price is None else Decimal(price)
            key = {"batch_id": batch_id, "service": service, "destination": destination}
            self.add("price_lines", price=amount, status=line_status, **key)
