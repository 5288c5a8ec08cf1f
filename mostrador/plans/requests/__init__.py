"""Apply the feed of write requests in bulk, with the same result as processing them sequentially."""
