"""DataFrame -> DataFrame operators of the NFT pipeline and its analytics."""
