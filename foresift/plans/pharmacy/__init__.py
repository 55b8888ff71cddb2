"""Product matching and price comparison across pharmacy price lists."""
