"""Brute-force reference graph algorithms. Transfers are ``(src, dst, amount, fee, ...)`` tuples."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict, deque


def vertices(transfers) -> set[int]:
    return {vertex for row in transfers for vertex in row[:2]}


def build_directed_adjacency(transfers) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst, *_ in transfers:
        if src != dst:
            adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(transfers) -> dict[int, set[int]]:
    return build_directed_adjacency(
        [*transfers, *[(dst, src) for src, dst, *_ in transfers]]
    )


def get_min_edge_fees(transfers) -> dict[int, dict[int, float]]:
    fees = defaultdict(dict)
    for src, dst, _, fee, *_ in transfers:
        if fee is not None and 0 <= fee < float("inf"):
            fees[src][dst] = min(fee, fees[src].get(dst, fee))
    return fees


def shortest_path_costs(source: int, fees) -> dict[int, float]:
    costs, heap = {}, [(0.0, source)]
    while heap:
        cost, wallet = heapq.heappop(heap)
        if wallet not in costs:
            costs[wallet] = cost
            for neighbor, fee in fees[wallet].items():
                heapq.heappush(heap, (cost + fee, neighbor))
    return costs


def shortest_path_hops(source: int, adjacency) -> dict[int, int]:
    hops, queue = {source: 0}, deque([source])
    while queue:
        wallet = queue.popleft()
        for neighbor in adjacency[wallet]:
            if neighbor not in hops:
                hops[neighbor] = hops[wallet] + 1
                queue.append(neighbor)
    return hops


def all_pairs_hops(transfers, ids=()) -> dict[int, dict[int, int]]:
    adjacency = build_directed_adjacency(transfers)
    return {
        source: shortest_path_hops(source, adjacency)
        for source in vertices(transfers) | set(ids)
    }


def strong_groups(transfers, ids=()) -> dict[int, set[int]]:
    reachable = all_pairs_hops(transfers, ids)
    return {
        src: {dst for dst in reachable[src] if src in reachable[dst]}
        for src in reachable
    }


def bow_tie(transfers, ids=()) -> dict[int, str]:
    reachable = all_pairs_hops(transfers, ids)
    core = min(
        strong_groups(transfers, ids).values(), key=lambda scc: (-len(scc), min(scc))
    )
    pivot = min(core)
    zones = {
        "core": core,
        "in": {wallet for wallet in reachable if pivot in reachable[wallet]},
        "out": reachable[pivot],
        "fringe": shortest_path_hops(pivot, build_undirected_adjacency(transfers)),
        "apart": reachable,
    }
    return {
        wallet: next(zone for zone in zones if wallet in zones[zone])
        for wallet in reachable
    }


def core_numbers(transfers) -> dict[int, int]:
    remaining, cores, k = dict(build_undirected_adjacency(transfers)), {}, 0
    while remaining:
        peeled = {
            wallet for wallet, neighbors in remaining.items() if len(neighbors) <= k
        }
        cores |= dict.fromkeys(peeled, k)
        remaining = {
            wallet: neighbors - peeled
            for wallet, neighbors in remaining.items()
            if wallet not in peeled
        }
        k += not peeled
    return cores


def compute_betweenness(transfers) -> dict[int, float]:
    adjacency = build_directed_adjacency(transfers)
    wallets = vertices(transfers)
    betweenness = dict.fromkeys(wallets, 0.0)
    for source in wallets:
        hops = shortest_path_hops(source, adjacency)
        dag_edges = [
            (a, b) for a in hops for b in adjacency[a] if hops[b] == hops[a] + 1
        ]
        path_counts = Counter({source: 1})
        dependency = Counter()
        for a, b in dag_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(dag_edges):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        for wallet in dependency.keys() - {source}:
            betweenness[wallet] += dependency[wallet] / (
                len(wallets) * (len(wallets) - 1)
            )
    return betweenness


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_modularity(transfers, community: dict[int, int]) -> float:
    edges = [
        (a, b)
        for a, neighbors in build_undirected_adjacency(transfers).items()
        for b in neighbors
    ]
    volumes = Counter(community[a] for a, _ in edges)
    num_internal = sum(community[a] == community[b] for a, b in edges)
    return num_internal / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(transfers) -> dict[int, int]:
    edges = [
        (a, b)
        for a, neighbors in build_undirected_adjacency(transfers).items()
        for b in neighbors
    ]
    wallet_to_node = {wallet: wallet for wallet, _ in edges}
    while True:
        weights = defaultdict(Counter)
        for a, b in edges:
            weights[wallet_to_node[a]][wallet_to_node[b]] += 1
        community = _run_local_moves(weights, len(edges))
        if len(set(community.values())) == len(community):
            return wallet_to_node
        wallet_to_node = {
            wallet: community[node] for wallet, node in wallet_to_node.items()
        }


def _run_local_moves(weights, total_weight: int) -> dict[int, int]:
    strength = {node: sum(neighbors.values()) for node, neighbors in weights.items()}
    community = {node: node for node in weights}
    volume = dict(strength)
    previous = None
    while community != previous:
        previous = dict(community)
        for node in sorted(weights):
            volume[community[node]] -= strength[node]
            community_weights = Counter({community[node]: 0})
            for neighbor in weights[node].keys() - {node}:
                community_weights[community[neighbor]] += weights[node][neighbor]
            gains = {
                c: w * total_weight - strength[node] * volume[c]
                for c, w in community_weights.items()
            }
            community[node] = max(gains, key=gains.get)
            volume[community[node]] += strength[node]
    return community


def compute_tainted_receipts(feed, watchlist) -> Counter:
    """Sum the tainted amount each wallet receives, replaying blocks with FIFO accounting."""
    blocks = defaultdict(list)
    for src, dst, amount, _, tx_hash, _, block_time, _ in set(feed):
        if amount and amount > 0 and src != dst:
            blocks[block_time].append((tx_hash, src, dst, amount))
    unspent, received = defaultdict(deque), Counter()
    for block_time in sorted(blocks):
        pending_receipts = []
        for _, src, dst, amount in sorted(blocks[block_time]):
            tainted = (
                amount if src in watchlist else _consume_receipts(unspent[src], amount)
            )
            pending_receipts.append((dst, amount, tainted))
        for dst, amount, tainted in pending_receipts:
            unspent[dst].append((amount, tainted / amount))
            received[dst] += tainted
    return received


def _consume_receipts(receipts: deque, amount: float) -> float:
    tainted = 0.0
    while receipts and amount > 0:
        balance, taint_ratio = receipts.popleft()
        if balance > amount:
            receipts.appendleft((balance - amount, taint_ratio))
        tainted += min(balance, amount) * taint_ratio
        amount -= balance
    return tainted


def diameter(transfers) -> list[tuple[float, int, int]]:
    fees = get_min_edge_fees(transfers)
    costs = {
        (a, b): cost
        for a in vertices(transfers)
        for b, cost in shortest_path_costs(a, fees).items()
    }
    max_cost = max(costs.values(), default=0)
    return sorted(
        (max_cost, *pair)
        for pair in costs
        if max_cost - costs[pair] <= 1e-12 * max_cost
    )[:1]
