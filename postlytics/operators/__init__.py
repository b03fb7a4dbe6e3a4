"""DataFrame operators: cleaning, bag joins, group tops, exact quantiles and envelopes."""
