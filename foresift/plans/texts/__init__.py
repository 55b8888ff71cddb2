"""Text analytics: recipe topic modelling and document retrieval for question answering."""
