"""Table contracts, bronze readers, landed-extract parsing and table publishing."""
