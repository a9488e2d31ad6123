"""A fake provider client. The access token selects the simulated bank behaviour."""

import json
import os
from collections import Counter

from pyspark import TaskContext

from bankloom.sources.provider import NOT_READY, RATE_LIMITED, Reply
from tests.support.samples import asset_report, card, transaction

N_TRANSACTIONS = 1201


def connect():
    request_counts = Counter()

    def client(request):
        request_counts[request] += 1
        behaviour = request.access_token
        account_id = f"account {request.token_id}"
        if (
            behaviour == "always busy"
            or behaviour == "busy"
            and request_counts[request] < 3
        ):
            return Reply(
                error_code=NOT_READY if request.kind == "asset_report" else RATE_LIMITED
            )
        if behaviour == "breaks" and request.page_offset:
            raise ConnectionError
        if (
            behaviour == "loses its worker"
            and request.page_offset
            and not TaskContext.get().attemptNumber()
        ):
            os._exit(1)
        if behaviour == "garbles":
            return Reply('{"transactions": [')

        indices = range(
            request.page_offset,
            min(request.page_offset + request.page_size, N_TRANSACTIONS),
        )
        date_range = f"{request.start_date} to {request.end_date}"
        page = [
            transaction(
                f"{request.token_id}-{index}", account_id=account_id, name=date_range
            )
            for index in indices
        ]
        documents = {
            "transactions": {
                "transactions": page,
                "total_transactions": N_TRANSACTIONS,
            },
            "accounts": [{"account_id": account_id, "balances": {"current": 5}}],
            "liabilities": {
                "credit": [
                    card(
                        account_id, is_overdue=None if behaviour == "sloppy" else False
                    )
                ]
            },
            "asset_report": asset_report("r", account_id, 5),
            "investments_holdings": {
                "holdings": [
                    {"account_id": account_id, "security_id": "s", "quantity": 2}
                ]
            },
            "investments_transactions": {
                "investment_transactions": [
                    {**r, "investment_transaction_id": r["transaction_id"]}
                    for r in page
                ],
                "total_investment_transactions": N_TRANSACTIONS,
            },
            "categories": {
                "categories": [
                    {"category_id": "1", "group": "place", "hierarchy": ["Food"]}
                ]
            },
        }
        return Reply(json.dumps(documents.get(request.kind, {})))

    return client


def connect_to_nothing():
    return lambda request: Reply(error_code="UNREACHABLE")
