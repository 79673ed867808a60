"""Terms and contracts over time: status, flows, retention and allowances."""
