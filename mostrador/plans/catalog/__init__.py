"""Jobs that query and update the document catalogue, reshape its specs and join it with the orders."""
