"""Pure-Python reference implementations of the queries. Each method returns the expected rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from tests import brute_force
from tests.ledgers import read_rows

WEEK = timedelta(days=7)


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def sum_amounts(transfers) -> tuple:
    return total(row[2] for row in transfers), total(row[3] for row in transfers)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def rank_by_score(scores: dict) -> list:
    return sorted(scores, key=lambda key: (-round(scores[key], 9), key))


def find_connected_components(ids, edges) -> list[frozenset]:
    adjacency = brute_force.build_undirected_adjacency(edges)
    return list(
        {frozenset(brute_force.shortest_path_hops(id_, adjacency)) for id_ in ids}
    )


def count_triangles_per_vertex(edges) -> Counter:
    adjacency = brute_force.build_undirected_adjacency(edges)
    return Counter(
        c
        for c in list(adjacency)
        for a, b in combinations(adjacency[c], 2)
        if b in adjacency[a]
    )


def labels(ids, edges) -> dict:
    label_by_id = {id_: id_ for id_ in ids}
    for _ in range(7):
        votes = defaultdict(Counter)
        for src, dst, *_ in edges:
            votes[src][label_by_id[dst]] += 1
            votes[dst][label_by_id[src]] += 1
        label_by_id = label_by_id | {
            id_: rank_by_score(counts)[0] for id_, counts in votes.items()
        }
    return label_by_id


def pagerank(restart_ids, edges, sum_to=None) -> dict:
    out_degrees, ranks = Counter(row[0] for row in edges), dict.fromkeys(
        restart_ids, 1.0
    )
    for _ in range(15):
        previous_ranks, ranks = ranks, Counter(dict.fromkeys(restart_ids, 0.15))
        for src, dst, *_ in edges:
            if src in previous_ranks:
                ranks[dst] += 0.85 * previous_ranks[src] / out_degrees[src]
    rank_sum = sum(ranks.values())
    return {
        id_: rank * (sum_to or len(ranks)) / rank_sum for id_, rank in ranks.items()
    }


class ReferenceLedger:
    def __init__(self, ledger_dir: str):
        self.wallets = read_rows(ledger_dir, "wallets")
        self.transfers = read_rows(ledger_dir, "transfers")
        self.feed = list(set(read_rows(ledger_dir, "transfer_feed")))
        self.ids = {id_ for id_, _ in self.wallets} | brute_force.vertices(
            self.transfers
        )
        self.around = defaultdict(
            set, brute_force.build_undirected_adjacency(self.transfers)
        )
        address_rows = sorted(
            (row for row in self.wallets if row[1] is not None), reverse=True
        )
        self.address = dict(address_rows)
        id_by_address = {address: id_ for id_, address in address_rows}
        self.watched = {
            id_by_address[address]
            for _, address in read_rows(ledger_dir, "watchlist")
            if address in id_by_address
        }

    def pagerank_personalized(self):
        scores = pagerank(self.watched, self.transfers, sum_to=1)
        return [(id_, score, id_ in self.watched) for id_, score in scores.items()]

    def pagerank_daily(self):
        positions = {}
        for day, edges in sorted(
            group_by(self.feed, lambda row: row[6].date()).items()
        ):
            ranks = pagerank(brute_force.vertices(edges), edges)
            for position, id_ in enumerate(rank_by_score(ranks)[:10], 1):
                positions[day, id_] = position
                yield day, position, id_, ranks[id_], positions.get(
                    (day - timedelta(days=1), id_)
                )

    def hubs_and_authorities(self):
        edges = {row[:2] for row in self.transfers if row[0] != row[1]}
        hubs = dict.fromkeys(brute_force.vertices(edges), 1)
        for _ in range(15):
            authorities = {
                id_: sum(hubs[a] for a, b in edges if b == id_) for id_ in hubs
            }
            hubs = {
                id_: sum(authorities[b] for a, b in edges if a == id_) for id_ in hubs
            }
        return [
            (
                id_,
                hubs[id_] / sum(hubs.values()),
                authorities[id_] / sum(authorities.values()),
            )
            for id_ in hubs
        ]

    def clustering_coefficient(self):
        triangle_counts = count_triangles_per_vertex(self.transfers)
        for id_ in self.ids:
            degree = len(self.around[id_])
            yield id_, degree, safe_divide(
                2 * triangle_counts[id_], degree * (degree - 1)
            )

    def link_strength(self):
        for a, b in {
            tuple(sorted(row[:2])) for row in self.transfers if row[0] != row[1]
        }:
            overlap = len(self.around[a] & self.around[b])
            yield a, b, overlap, safe_divide(
                overlap, len(self.around[a] | self.around[b]) - 2
            )

    def payment_cycles(self):
        transfers_by_pair = dict(group_by(self.transfers, lambda row: row[:2]))
        for a, b in transfers_by_pair:
            for c in self.ids:
                if (
                    a < b != c > a
                    and (b, c) in transfers_by_pair
                    and (c, a) in transfers_by_pair
                ):
                    legs = [
                        transfers_by_pair[a, b],
                        transfers_by_pair[b, c],
                        transfers_by_pair[c, a],
                    ]
                    yield a, b, c, min(map(len, legs)), min(
                        sum_amounts(leg)[0] or 0.0 for leg in legs
                    )

    def incremental_triangles(self):
        before = count_triangles_per_vertex(self.transfers)
        after = count_triangles_per_vertex(self.transfers + self.feed)
        return [(id_, before[id_], after[id_]) for id_ in after - before]

    def components_without_hubs(self):
        hubs = {id_ for id_ in self.ids if len(self.around[id_]) > 50}
        non_hub_edges = [row for row in self.transfers if hubs.isdisjoint(row[:2])]
        for component in find_connected_components(self.ids - hubs, non_hub_edges):
            adjacent_hub_count = sum(bool(self.around[hub] & component) for hub in hubs)
            yield min(component), len(component), sum(
                row[0] in component for row in non_hub_edges
            ), adjacent_hub_count

    def asset_networks(self):
        for asset, rows in group_by(
            self.transfers, lambda row: row[5] or "unknown"
        ).items():
            degrees = Counter(id_ for row in rows for id_ in row[:2])
            sizes = list(map(len, find_connected_components(degrees, rows)))
            max_degree_id = rank_by_score(degrees)[0]
            yield asset, len(rows), len(degrees), sum_amounts(rows)[1], len(sizes), max(
                sizes
            ), max_degree_id

    def community_quality(self):
        label_by_id = labels(self.ids, self.transfers)
        edge_count = len(self.transfers)
        for community, size in Counter(label_by_id.values()).items():
            incidence_counts = Counter(
                (label_by_id[a] == community) + (label_by_id[b] == community)
                for a, b, *_ in self.transfers
            )
            volume = 2 * incidence_counts[2] + incidence_counts[1]
            modularity = (
                incidence_counts[2] / edge_count - (volume / 2 / edge_count) ** 2
            )
            yield community, size, incidence_counts[2], incidence_counts[
                1
            ], safe_divide(incidence_counts[1], volume), modularity

    def community_flows(self):
        label_by_id = labels(self.ids, self.transfers)
        for pair, rows in group_by(
            self.transfers, lambda t: (label_by_id[t[0]], label_by_id[t[1]])
        ).items():
            yield *pair, len(rows), len({row[0] for row in rows}), *sum_amounts(rows)

    def community_leaders(self):
        ranks = pagerank(self.ids, self.transfers)
        for community, members in group_by(
            rank_by_score(ranks), labels(self.ids, self.transfers).get
        ).items():
            for position, id_ in enumerate(members[:3], 1):
                yield community, position, len(members), id_, self.address.get(
                    id_
                ), ranks[id_]

    def community_evolution(self):
        transfers_by_week = group_by(
            self.feed, lambda row: row[6].date() - timedelta(row[6].weekday())
        )
        labels_by_week = {
            week: labels(brute_force.vertices(rows), rows)
            for week, rows in transfers_by_week.items()
        }

        def find_best_match(week, community, other_week):
            other_labels = labels_by_week.get(other_week, {})
            overlaps = Counter(
                other_labels[id_]
                for id_ in other_labels
                if labels_by_week[week].get(id_) == community
            )
            return (
                (rank_by_score(overlaps)[0], max(overlaps.values()))
                if overlaps
                else (None, 0)
            )

        for week in labels_by_week:
            previous_communities = set(labels_by_week.get(week - WEEK, {}).values())
            predecessor_counts = Counter(
                find_best_match(week - WEEK, community, week)[0]
                for community in previous_communities
            )
            for community, size in Counter(labels_by_week[week].values()).items():
                predecessor, overlap = find_best_match(week, community, week - WEEK)
                event = (
                    ["split", "continued", "merged"][
                        min(predecessor_counts[community], 2)
                    ]
                    if overlap
                    else "new"
                )
                yield week, community, size, predecessor, overlap, find_best_match(
                    week, community, week + WEEK
                )[0], event

    def deposit_owners(self):
        ids = brute_force.vertices(self.transfers)
        edges = {row[:2] for row in self.transfers}
        hubs = {id_ for id_ in ids if len(self.around[id_]) > 50}
        hub_by_deposit = {}
        for id_ in ids - hubs:
            payees = {b for a, b in edges if a == id_ != b}
            payers = {a for a, b in edges if b == id_ != a}
            if len(payees) == 1 and payees <= hubs and payers and not payers & hubs:
                hub_by_deposit[id_] = min(payees)
        for component in find_connected_components(
            ids, [edge for edge in edges if edge[1] in hub_by_deposit]
        ):
            deposit_count = len(component & hub_by_deposit.keys())
            yield from (
                (
                    id_,
                    min(component),
                    len(component),
                    deposit_count,
                    hub_by_deposit.get(id_),
                )
                for id_ in component
            )

    def export_feed(self):
        address_by_id = dict(
            sorted((row for row in self.wallets if row[1]), reverse=True)
        )
        dense_ids = defaultdict(lambda: len(dense_ids))
        for src, dst, *values, _, _ in sorted(
            self.feed, key=lambda row: (row[6], row[4])
        ):
            if None not in values[:2] and values[2]:
                yield dense_ids[src], dense_ids[dst], *values, address_by_id.get(
                    src
                ), address_by_id.get(dst)

    def watchlist_exposure(self):
        pairs = [row[:2] for row in self.transfers]
        for direction, edges in (
            ("downstream", pairs),
            ("upstream", [(b, a) for a, b in pairs]),
        ):
            candidates_by_id, adjacency = defaultdict(
                list
            ), brute_force.build_directed_adjacency(edges)
            for source in self.watched:
                for id_, hops in brute_force.shortest_path_hops(
                    source, adjacency
                ).items():
                    candidates_by_id[id_].append((hops, source))
            yield from (
                (direction, id_, *min(candidates))
                for id_, candidates in candidates_by_id.items()
            )

    def watchlist_neighbourhoods(self):
        for watched_id in self.watched:
            two_hop_ids = {watched_id}.union(
                *(self.around[id_] | {id_} for id_ in self.around[watched_id])
            )
            rows = [row for row in self.transfers if two_hop_ids.issuperset(row[:2])]
            yield watched_id, len(self.around[watched_id]), len(two_hop_ids), len(
                rows
            ), *sum_amounts(rows)

    def trace_funds_in_time(self):
        earliest_arrivals = {}
        for event_time, src, dst in sorted(
            (row[6].replace(tzinfo=None), *row[:2]) for row in self.feed
        ):
            if src in self.watched or (
                src in earliest_arrivals and earliest_arrivals[src][0] < event_time
            ):
                earliest_arrivals.setdefault(dst, (event_time, src))
        return [
            (id_, *arrival)
            for id_, arrival in earliest_arrivals.items()
            if id_ not in self.watched
        ]

    def running_totals(self):
        for id_, event_time in {(id_, row[6]) for row in self.feed for id_ in row[:2]}:
            rows = [row for row in self.feed if id_ in row[:2] and row[6] <= event_time]
            sent, fees = sum_amounts([row for row in rows if row[0] == id_])
            received, _ = sum_amounts([row for row in rows if row[1] == id_])
            totals = [value or 0.0 for value in (sent, received, fees)]
            yield id_, event_time.replace(tzinfo=None), *totals, len(rows)

    def pass_through_transfers(self):
        transfers = [row for row in self.feed if (row[2] or 0) > 0 and row[0] != row[1]]
        for src, _, amount, _, tx_hash, _, event_time, _ in transfers:
            prior_inflows = [
                (event_time - t[6], t[4], t[2])
                for t in transfers
                if t[1] == src and t[6] < event_time
            ]
            for delay, in_hash, received in sorted(prior_inflows)[:1]:
                if delay.total_seconds() <= 3600 and received / 2 <= amount <= received:
                    yield tx_hash, in_hash, src, delay.total_seconds(), amount / received

    def stream_round_trips(self):
        for outbound, inbound in combinations(
            sorted(self.feed, key=lambda row: row[6]), 2
        ):
            seconds = (inbound[6] - outbound[6]).total_seconds()
            if (
                outbound[0] == inbound[1] != outbound[1] == inbound[0]
                and 0 < seconds <= 3600
            ):
                yield outbound[4], inbound[4], *outbound[:2], seconds

    def pair_flows(self):
        transfers_by_pair = dict(group_by(self.transfers, lambda row: row[:2]))
        for (src, dst), rows in transfers_by_pair.items():
            min_fee = min((row[3] for row in rows if row[3] is not None), default=None)
            assets = {row[5] for row in rows} - {None}
            reverse_rows = transfers_by_pair.get((dst, src), [])
            yield src, dst, len(rows), *sum_amounts(rows), min_fee, len(assets), len(
                reverse_rows
            ), sum_amounts(reverse_rows)[0]

    def top_counterparties(self):
        transfer_counts = defaultdict(Counter)
        for src, dst in (row[:2] for row in self.transfers if row[0] != row[1]):
            transfer_counts[src, "out"][dst] += 1
            transfer_counts[dst, "in"][src] += 1
        for key, counts in transfer_counts.items():
            for position, counterparty in enumerate(rank_by_score(counts)[:3], 1):
                share = counts[counterparty] / counts.total()
                yield *key, position, counterparty, self.address.get(
                    counterparty
                ), counts[counterparty], share

    def degree_distribution(self):
        for direction, endpoints in (
            ("out", slice(1)),
            ("in", slice(1, 2)),
            ("both", slice(2)),
        ):
            degrees = [
                sum(row[endpoints].count(id_) for row in self.transfers)
                for id_ in self.ids
            ]
            for degree, wallet_count in Counter(degrees).items():
                yield direction, degree, wallet_count, sum(
                    d >= degree for d in degrees
                ) / len(degrees)

    def graph_integrity_audit(self):
        def count_duplicate_keys(keys):
            return sum(count > 1 for count in Counter(keys).values())

        wallet_ids = [id_ for id_, _ in self.wallets]
        endpoint_ids = brute_force.vertices(self.transfers)
        address_rows = {row for row in self.wallets if row[1] is not None}
        return {
            "null_addresses": sum(address is None for _, address in self.wallets),
            "repeated_ids": count_duplicate_keys(wallet_ids),
            "conflicting_ids": count_duplicate_keys(id_ for id_, _ in address_rows),
            "shared_addresses": count_duplicate_keys(
                address for _, address in address_rows
            ),
            "unlisted_endpoints": len(endpoint_ids - set(wallet_ids)),
            "isolated_wallets": len(set(wallet_ids) - endpoint_ids),
            "self_loops": sum(row[0] == row[1] for row in self.transfers),
            "repeated_transfers": len(self.transfers) - len(set(self.transfers)),
            "unusable_amounts": sum(
                row[2] is None or row[2] < 0 for row in self.transfers
            ),
            "unusable_fees": sum(
                row[3] is None or row[3] < 0 for row in self.transfers
            ),
        }.items()

    def graph_counts(self):
        component_ids = list(
            map(min, find_connected_components(self.ids, self.transfers))
        )
        counts = map(len, (self.address, self.ids, self.transfers, component_ids))
        return [(*counts, max(component_ids, default=None))]
