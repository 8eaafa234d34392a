SELECT DISTINCT id, hashtag FROM entity_uses
