"""Generic DataFrame operators, independent of the catalogue record schema."""
