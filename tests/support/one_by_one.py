"""Plain Python reference implementation of the load: applies batches sequentially, in place.

It shares no code or optimizations with the library, so it serves as an independent test oracle.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count, product

TARGET_KEY = (
    "package_code",
    "service_code",
    "zone_name",
    "band_name",
    "usage_code",
    "rate_type_code",
)
ENTRY_ADDRESS_KEY = ("card_id", "zone_id", "band_id", "rate_type_id")


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[name] for name in key_columns)
            )
        ].append(row)
    return groups


def source_key(row):
    return row["service"], row["destination"]


@dataclass
class BatchOutcome:
    status: int = 0
    flags: dict = field(default_factory=dict)
    trace: list = field(default_factory=list)
    cards: list = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)


class ReferenceCatalog:
    def __init__(self, tables):
        """`tables` maps table names to lists of dicts, which are copied."""
        tables = {name: [dict(row) for row in rows] for name, rows in tables.items()}
        self.batches = tables["price_batches"]
        self.lines = group_by_key(tables["price_lines"], "batch_id")
        self.mapping = group_by_key(tables["price_mapping"], "service", "destination")
        self.codes = group_by_key(tables["catalog_codes"], "kind", "code")
        self.newest = {
            model: max(row["model_version"] for row in rows)
            for model, rows in group_by_key(
                tables["model_versions"], "kind", "model_id"
            ).items()
        }
        links = [row for row in tables["plan_links"] if self.is_newest(row, "plan")]
        self.links = group_by_key(links, "package_id", "service_id", "usage_id")
        self.headers = group_by_key(tables["card_versions"], "card_id")
        self.zones = group_by_key(tables["card_zones"], "card_id", "card_version")
        self.entries = group_by_key(tables["card_entries"], "card_id", "card_version")
        self.elements = group_by_key(tables["card_elements"], "entry_id")
        self.params = group_by_key(tables["card_params"], "element_id")
        self.fresh_ids = count(10**15)
        self.idle = defaultdict(list)
        used_services = {line["service"] for line in tables["price_lines"]}
        for row in tables["price_mapping"]:
            if row["destination"] is not None and row["service"] not in used_services:
                for card_id in self.linked(row):
                    self.idle[card_id].append(row)
        self.outcomes = {}
        self.new_prices = []
        self.new_versions = []
        self.touched = {}

    def is_newest(self, row, kind):
        version = row[f"{kind}_version"]
        return version is not None and version == self.newest.get(
            (kind, row[f"{kind}_id"])
        )

    def ids(self, kind, code):
        return [row["code_id"] for row in self.codes[kind, code]]

    def linked(self, row):
        link_keys = product(
            *(self.ids(k, row[f"{k}_code"]) for k in ("package", "service", "usage"))
        )
        return {link["card_id"] for key in link_keys for link in self.links[key]} - {
            None
        }

    def latest(self, card_id):
        published = [row for row in self.headers[card_id] if row["card_version"] > 0]
        return max(published, key=lambda row: row["card_version"], default=None)

    def draft_header(self, card_id):
        return next(
            (row for row in self.headers[card_id] if row["card_version"] == 0), None
        )

    def cells(self, entries, current_only):
        """Return the price cells of `entries` as {entry_key: {tier: [param, ...]}}."""
        cells = defaultdict(lambda: defaultdict(list))
        for entry in entries:
            entry_key = tuple(entry[name] for name in ENTRY_ADDRESS_KEY)
            is_current = self.is_newest(entry, "zone_model") and self.is_newest(
                entry, "time_model"
            )
            if None in entry_key or (current_only and not is_current):
                continue
            for element in self.elements[entry["entry_id"]]:
                for param in self.params[element["element_id"]]:
                    if param["slot"] == (1 if element["module_code"] == 3 else 4):
                        cells[entry_key][param["tier"]].append(param)
        return cells

    def live_cells(self, card_id):
        latest = self.latest(card_id)
        return self.cells(
            self.entries[card_id, latest["card_version"]] if latest else [], True
        )

    def covered(self, row, card_id, cells):
        """Yield (entry_key, tier, params) for each address in `cells` that a mapping row covers."""
        zone_ids = self.ids("zone", row["zone_name"])
        band_ids = self.ids("band", row["band_name"])
        for entry_key in product(
            [card_id], zone_ids, band_ids, self.ids("rate_type", row["rate_type_code"])
        ):
            for tier, params in cells.get(entry_key, {}).items():
                if row["tier"] in (0, tier):
                    yield entry_key, tier, params

    def load(
        self, statuses=(0,), order_by="effective_at", check_mapping=True, strict=False
    ):
        queue = [batch for batch in self.batches if batch["status"] in statuses]
        queue.sort(
            key=lambda batch: (batch[order_by] or datetime.max, batch["batch_id"])
        )
        for batch in queue:
            outcome = self.outcomes[batch["batch_id"]] = BatchOutcome()
            lines = self.lines[batch["batch_id"]]
            outcome.flags = dict.fromkeys(map(source_key, lines))
            if check_mapping:
                self.check_mapping(lines, outcome)
            if strict and not outcome.status:
                self.check_codes(lines, outcome)
            if not outcome.status:
                self.apply(batch, lines, outcome)
        return self

    def check_mapping(self, lines, outcome):
        if unmapped := [key for key in outcome.flags if not self.mapping[key]]:
            outcome.status = 10
            outcome.flags |= dict.fromkeys(unmapped, 10)
            return
        lines_by_target = defaultdict(list)
        for line in lines:
            for row in self.mapping[source_key(line)]:
                lines_by_target[
                    *(row[name] for name in TARGET_KEY), row["tier"]
                ].append(line)
        for target_lines in lines_by_target.values():
            if len({line["price"] for line in target_lines} - {None}) > 1:
                outcome.status = 40
                outcome.flags |= dict.fromkeys(map(source_key, target_lines), 40)

    def check_codes(self, lines, outcome):
        mapping_rows = [row for line in lines for row in self.mapping[source_key(line)]]
        codes = {
            (k, row[f"{k}_code"])
            for row in mapping_rows
            for k in ("package", "service", "usage")
        }
        outcome.counts["ambiguous"] = sum(len(self.ids(*code)) > 1 for code in codes)
        outcome.status = 2 if outcome.counts["ambiguous"] else 0

    def apply(self, batch, lines, outcome):
        effective_at = batch["effective_at"]
        routes = [
            (line, row, card_id)
            for line in lines
            for row in self.mapping[source_key(line)]
            for card_id in self.linked(row)
        ]
        linked_cards = {card_id for _, _, card_id in routes}
        valid_from_by_card = {
            card_id: self.latest(card_id)["valid_from"]
            for card_id in linked_cards
            if self.latest(card_id)
        }
        newer_cards = {
            card_id
            for card_id, date in valid_from_by_card.items()
            if date and effective_at and date > effective_at
        }
        outcome.trace = [
            f"{card_id}|{'ERR' if card_id in newer_cards else 'ADD'}|{date.date() if date else ''}"
            for card_id, date in sorted(valid_from_by_card.items())
        ]
        outcome.cards = [
            (
                card_id,
                "ERR" if card_id in newer_cards else "ADD",
                self.latest(card_id)["card_version"],
                date,
            )
            for card_id, date in valid_from_by_card.items()
        ]
        live_cells = {card_id: self.live_cells(card_id) for card_id in linked_cards}
        draft_cells = {
            card_id: self.cells(self.entries[card_id, 0], True)
            for card_id in linked_cards
        }

        lines_by_address = defaultdict(list)
        carried_prices = defaultdict(set)
        idle_routes = [
            ({"price": None}, row, card_id)
            for card_id in valid_from_by_card
            for row in self.idle[card_id]
        ]
        for line, row, card_id in routes + idle_routes:
            for entry_key, tier, params in self.covered(
                row, card_id, {} if card_id in newer_cards else live_cells[card_id]
            ):
                if line["price"] is None:
                    carried_prices[entry_key, tier] |= {
                        param["param_value"] for param in params
                    }
                else:
                    lines_by_address[entry_key, tier].append(line)
        for address_lines in lines_by_address.values():
            if len({line["price"] for line in address_lines}) > 1:
                outcome.status = 40
                outcome.flags |= dict.fromkeys(map(source_key, address_lines), 40)
        if outcome.status:
            return

        outcome.flags |= {
            source_key(line): 20
            for line, _, card_id in routes
            if card_id in newer_cards
        }
        for line, row, card_id in routes:
            if line["price"] is None or outcome.flags[source_key(line)] == 20:
                continue
            for entry_key, tier, params in self.covered(
                row, card_id, draft_cells[card_id]
            ):
                mismatched_prices = {param["param_value"] for param in params} - {
                    None,
                    float(line["price"]),
                }
                if mismatched_prices and tier not in live_cells[card_id].get(
                    entry_key, {}
                ):
                    outcome.flags[source_key(line)] = 30
        if 30 in outcome.flags.values():
            outcome.status = 30
        elif newer_cards:
            outcome.status = 20
        elif not valid_from_by_card:
            outcome.status = 60
        elif effective_at is None or not all(
            map(self.draft_header, valid_from_by_card)
        ):
            outcome.status = 50
        else:
            outcome.status = 100
            prices = {
                address: price
                for address, (price, *rest) in carried_prices.items()
                if not rest
            }
            prices |= {
                address: float(address_lines[0]["price"])
                for address, address_lines in lines_by_address.items()
            }
            for card_id in valid_from_by_card:
                self.reprice(card_id, prices, outcome)
                self.publish(card_id, batch, outcome)

    def reprice(self, card_id, prices, outcome):
        for entry_key, tiers in self.cells(self.entries[card_id, 0], False).items():
            for tier, params in tiers.items():
                for param in params if (entry_key, tier) in prices else []:
                    param_key = param["element_id"], param["slot"], tier, card_id
                    self.touched.setdefault(param_key, (param["param_value"], param))
                    outcome.counts["repriced"] += (
                        param["param_value"] != prices[entry_key, tier]
                    )
                    param["param_value"] = prices[entry_key, tier]

    def publish(self, card_id, batch, outcome):
        version = self.latest(card_id)["card_version"] + 1
        effective_at = batch["effective_at"]
        self.draft_header(card_id)["valid_from"] = effective_at
        self.headers[card_id].append(
            self.draft_header(card_id) | {"card_version": version}
        )
        counts = Counter(headers=1, zones=len(self.zones[card_id, 0]))
        published_entries = {}
        for entry in self.entries[card_id, 0]:
            content = entry | {
                "entry_id": None,
                "card_version": version,
                "has_external_charge": False,
            }
            for element in self.elements[entry["entry_id"]]:
                has_module = element["module_code"] is not None
                if not (has_module or entry["has_external_charge"]):
                    continue
                new_entry = content | {"entry_id": next(self.fresh_ids)}
                parent = published_entries.setdefault(
                    tuple(content.values()), new_entry
                )
                new_ids = {"element_id": next(self.fresh_ids)}
                self.elements[parent["entry_id"]].append(element | new_ids)
                params = self.params[element["element_id"]] if has_module else []
                self.params[new_ids["element_id"]] = [
                    param | new_ids for param in params
                ]
                counts.update(elements=1, params=len(params))
        counts["entries"] = len(published_entries)
        self.entries[card_id, version] += published_entries.values()
        outcome.counts.update(counts)
        self.new_versions.append(
            (
                card_id,
                version,
                batch["batch_id"],
                effective_at,
                counts["entries"],
                counts["params"],
            )
        )
        for entry_key, tiers in self.cells(published_entries.values(), False).items():
            for tier, params in tiers.items():
                self.new_prices += [
                    (
                        batch["batch_id"],
                        version,
                        effective_at,
                        *entry_key,
                        tier,
                        param["param_value"],
                    )
                    for param in params
                ]

    def batch_rows(self, *count_names):
        return [
            (batch_id, outcome.status, *(outcome.counts[name] for name in count_names))
            for batch_id, outcome in self.outcomes.items()
        ]

    def flag_rows(self):
        return [
            (batch_id, *key, outcome.status, flag)
            for batch_id, outcome in self.outcomes.items()
            for key, flag in outcome.flags.items()
        ]

    def changed_params(self):
        return [
            (*key, old_value, param["param_value"])
            for key, (old_value, param) in self.touched.items()
            if old_value != param["param_value"]
        ]

    def redated_drafts(self, stored_headers):
        drafts = (row for row in stored_headers if row["card_version"] == 0)
        return [row for row in drafts if row != self.draft_header(row["card_id"])]

    def trace_rows(self):
        return [
            (batch_id, outcome.status, ";".join(outcome.trace))
            for batch_id, outcome in self.outcomes.items()
            if outcome.status not in (10, 40)
        ]

    def card_trace_rows(self):
        return [
            (
                batch_id,
                card_id,
                outcome.status,
                action,
                version,
                date,
                version + 1 if outcome.status == 100 else None,
            )
            for batch_id, outcome in self.outcomes.items()
            for card_id, action, version, date in outcome.cards
            if outcome.status not in (10, 40)
        ]
