SELECT partition_no, record_offset, hashtag FROM payload_uses
