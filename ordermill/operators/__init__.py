"""Order processing stages, each implemented as a DataFrame transformation."""
