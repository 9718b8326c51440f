"""Generate small synthetic carriers with as many card, mapping and batch conflicts as possible.

Values are sampled from low-cardinality sets, so shared cards, overlapping tiers, duplicates, nulls
and tied dates are common. Cards are not shared across carriers, so one load covers many scenarios.
"""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count, product
from random import Random

from ratebook.schemas import SCHEMAS

FIRST_ID = 10**9
ZONES = {FIRST_ID: "Nörd & Süd", FIRST_ID + 1: " <East> ", FIRST_ID + 2: "West"}
DESTINATIONS = ["*", "Côte d'Ivoire", 'The "Isles"; outer', " Peru "]
PRICES = [Decimal("0.1"), Decimal("0.25"), Decimal("7.5")]
DAYS = [datetime(2024, 12, 29) + timedelta(days=n) for n in range(8)]
STATUSES = [0] * 12 + [2, 2, 2, 100, 100, 30, 20, None, 77]

# Synthetic price file lines covering malformed input and parser edge cases.
RAW_LINES = [
    None,
    "",
    "\r",
    "a;b;1\r\r",
    "a;b",
    "a;b;1;2",
    'a"b;c;1',
    '"a;b;1',
    '"a;""x""";" b ";" 1.5 "',
    '"";b;1',
    "a;;1",
    "a;b;",
    "a;b;1,5",
    "a;b;.5",
    "a;b;1e3",
    "a;b;\t1",
    "a;b;-0.00005",
    "a;b;999999.99994",
    "a;b;999999.99995",
    f"a;b;{'9' * 50}",
    f"{'𝔸' * 128};b;1",
    f"{'a' * 129};b;x",
    "\ufeffservice;destination;price",
]


class _EdgeCaseBuilder:
    def __init__(self, seed, stray_share):
        self.stray_share = stray_share
        self.random = Random(seed)
        self.pick = self.random.choice
        self.ids = count(FIRST_ID + 100)
        self.tables = defaultdict(list)

    def chance(self, probability):
        return self.random.random() < probability

    def or_null(self, value, null_probability=0.05):
        return None if self.chance(null_probability) else value

    def add(self, table, repeat=0.0, **values):
        row = dict.fromkeys(SCHEMAS[table].names) | values
        self.tables[table] += [row] * (2 if self.chance(repeat) else 1)

    def shared_lists(self):
        for kind in ("package", "usage", "band", "rate_type"):
            self.add("catalog_codes", code_id=FIRST_ID, kind=kind, code="any")
        for zone_id, name in (
            ZONES | {FIRST_ID + 3: "West", FIRST_ID + 4: None}
        ).items():
            self.add("catalog_codes", code_id=zone_id, kind="zone", code=name)
        for kind, version in product(("zone_model", "time_model"), (1, 2)):
            self.add(
                "model_versions", model_id=FIRST_ID, kind=kind, model_version=version
            )

    def element(self, entry_id, card_id):
        element_id = next(self.ids)
        module_code = self.pick([1, 1, 1, 3, 3, None])
        self.add(
            "card_elements",
            element_id=element_id,
            entry_id=entry_id,
            module_code=module_code,
        )
        for slot, tier in product((1, 4), self.pick([(1, 2)] * 5 + [(1,)])):
            self.add(
                "card_params",
                element_id=element_id,
                slot=slot,
                tier=tier,
                param_value=self.or_null(float(self.pick(PRICES)), 0.15),
                card_id=self.or_null(card_id),
            )

    def version_rows(self, card_id, version):
        for zone_id in ZONES:
            version_key = {
                "card_id": card_id,
                "card_version": version,
                "zone_model_id": FIRST_ID,
            }
            self.add("card_zones", repeat=0.1, zone_id=zone_id, **version_key)
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2, 2])):
                entry_id = next(self.ids)
                self.add(
                    "card_entries",
                    entry_id=entry_id,
                    zone_id=self.or_null(zone_id, 0.03),
                    zone_model_version=self.pick([2] * 9 + [1]),
                    time_model_id=FIRST_ID,
                    time_model_version=self.or_null(2, 0.03),
                    band_id=FIRST_ID,
                    rate_type_id=FIRST_ID,
                    has_external_charge=self.or_null(version == 0 and self.chance(0.3)),
                    **version_key,
                )
                for _ in range(self.pick([0] + [1] * 8 + [2] * 3)):
                    self.element(entry_id, card_id)

    def card(self):
        card_id = next(self.ids)
        published_versions = self.pick(
            [[1]] * 5 + [[1, 2]] * 3 + [[1, 3, 4]] * 2 + [[]]
        )
        for version in published_versions + ([] if self.chance(0.05) else [0]):
            valid_from = self.or_null(self.pick(DAYS[:4]), 0.1)
            self.add(
                "card_versions",
                card_id=card_id,
                card_version=version,
                valid_from=valid_from,
            )
        orphan_versions = (
            [max(published_versions, default=0) + 1]
            if self.chance(self.stray_share)
            else []
        )
        for version in [0, *published_versions, *orphan_versions]:
            self.version_rows(card_id, version)
        return card_id

    def service_codes(self, carrier):
        """Add cards, service codes and the plan links between them, and return the codes."""
        card_ids = [self.card() for _ in range(self.pick([1, 2, 3]))]
        plan_id = next(self.ids)
        codes = [f"{carrier}-{n}" for n in range(3)]
        for version in (1, 2):
            self.add(
                "model_versions", model_id=plan_id, kind="plan", model_version=version
            )
        for code in codes:
            service_id = next(self.ids)
            self.add("catalog_codes", code_id=service_id, kind="service", code=code)
            for version in self.pick([(1, 2), (2, 3), (2, 2)]):
                self.add(
                    "plan_links",
                    repeat=0.2,
                    plan_id=plan_id,
                    plan_version=version,
                    package_id=FIRST_ID,
                    service_id=service_id,
                    usage_id=self.or_null(FIRST_ID),
                    card_id=self.or_null(self.pick(card_ids)),
                )
        return codes

    def mapping(self, carrier, codes):
        keys = [
            *product([carrier], DESTINATIONS),
            (f"idle {carrier}", "*"),
            (None, "*"),
            (carrier, None),
        ]
        for service, destination in keys:
            for _ in range(self.pick([1, 1, 2])):
                self.add(
                    "price_mapping",
                    repeat=0.1,
                    service=service,
                    destination=destination,
                    package_code="any",
                    service_code=self.pick(codes * 6 + ["an unknown code"]),
                    zone_name=self.pick([*ZONES.values()] * 6 + [""]),
                    band_name="any",
                    usage_code="any",
                    rate_type_code="any",
                    tier=self.pick([0, 0, 1, 2]),
                )

    def batch(self, carrier):
        batch_id = next(self.ids)
        default_price = self.pick(PRICES)
        self.add(
            "price_batches",
            batch_id=batch_id,
            file_name=f"{carrier}_{batch_id}.csv",
            loaded_at=self.or_null(self.pick(DAYS)),
            effective_at=self.or_null(self.pick(DAYS[1:])),
            status=self.pick(STATUSES),
            error_text=self.or_null("left by an earlier run", 0.7),
        )
        for _ in range(self.pick([0] + [1, 2, 3] * 5)):
            self.add(
                "price_lines",
                repeat=0.1,
                batch_id=self.or_null(batch_id, 0.02),
                service=carrier,
                destination=self.pick(DESTINATIONS * 15 + ["peru", ""]),
                price=self.or_null(
                    default_price if self.chance(0.6) else self.pick(PRICES), 0.2
                ),
                status=self.pick([None] * 6 + [2, 10, 30]),
            )

    def inbox(self):
        file_names = ["odd_20250102.csv", "resent_20250230.csv", "undated.txt"]
        for file_name, (line_no, raw_line) in product(file_names, enumerate(RAW_LINES)):
            for _ in range(self.pick([1, 1, 2])):
                self.add(
                    "price_inbox",
                    file_name=file_name,
                    line_no=line_no,
                    arrived_at=self.pick(DAYS),
                    raw_line=raw_line,
                )


def generate_edge_case_tables(
    seed: int, n_carriers: int, stray_share: float = 0
) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name.

    `stray_share` is the fraction of cards with orphan rows (no header) at their next version.
    """
    builder = _EdgeCaseBuilder(seed, stray_share)
    builder.shared_lists()
    builder.inbox()
    for i in range(n_carriers):
        carrier = f"odd{i}"
        builder.mapping(carrier, builder.service_codes(carrier))
        for _ in range(builder.pick([2, 6, 12])):
            builder.batch(carrier)
    return builder.tables
