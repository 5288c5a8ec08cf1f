"""Replay all request types against the shop's tables and catalogue in a single global order.

The result is equivalent to processing the requests sequentially, but no global loop is needed because the
work splits into stages that each depend only on earlier ones:

1. Deletion times of customers, orders and existing lines. These are never rejected, so this is an aggregation.
2. The state of an order at each request, derived from that order's earlier requests.
3. Stock and product deletions, as ledger entries per group of products linked by transfers that may fail.
4. Prices, per product.
5. Order totals and the audit log, per order.

The catalogue is independent of these stages. Requests are validated by the rules in ``plans.requests.rules``, as in
the single-type jobs, and request types interact as follows:

- Deleted rows are not visible to later requests. Deletes cascade from customers to orders and from orders to lines.
- A line's units are restocked whenever a ``cancelar`` request cancels its order, and again when the line is deleted.
- Only ``agregar_item`` and ``quitar_item`` reset an order's total to the sum of its lines.
- New lines are assigned ids at the end, so they cannot be removed by id within the same replay.
"""
